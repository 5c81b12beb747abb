-- uses: transaction_lines
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_date, file_path
FROM transaction_lines
WHERE reason IS NULL
