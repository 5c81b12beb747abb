-- uses: transaction_lines
SELECT file_path, line_no, reason, line_text FROM transaction_lines WHERE reason IS NOT NULL
