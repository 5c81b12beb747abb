-- uses: transaction_lines
SELECT file_path, line_no, coalesce(field[3], '') AS field_text, amt FROM transaction_lines
