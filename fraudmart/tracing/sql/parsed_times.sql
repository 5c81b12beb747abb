-- uses: transaction_lines
SELECT file_path, line_no, coalesce(field[2], '') AS field_text, trans_date FROM transaction_lines
