-- uses: transaction_lines
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, file_date,
       file_date + INTERVAL 22 HOUR AS create_dt, create_dt AS update_dt
FROM transaction_lines
WHERE reason IS NULL
