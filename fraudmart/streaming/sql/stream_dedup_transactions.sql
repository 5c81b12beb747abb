-- uses: timely_operations
SELECT DISTINCT trans_id, trans_date, amt, card_key, oper_type, oper_result, terminal FROM timely_operations
