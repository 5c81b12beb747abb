-- uses: operations
SELECT DISTINCT card_key, trans_date, trans_id, amt, oper_result
FROM operations
WHERE card_key IS NOT NULL AND trans_date IS NOT NULL
