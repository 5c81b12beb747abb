-- uses: operations, card_rows
SELECT trans_id, trans_date, card_key, account_num
FROM operations JOIN (SELECT DISTINCT * FROM card_rows) USING (card_key)
