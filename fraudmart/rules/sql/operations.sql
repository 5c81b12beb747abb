SELECT trans_id, trans_date, amt, nullif(card_num, '') AS card_num, nullif(oper_type, '') AS oper_type,
       nullif(oper_result, '') AS oper_result, nullif(terminal, '') AS terminal, file_date,
       nullif(replace(card_num, ' ', ''), '') AS card_key
FROM card_transactions
