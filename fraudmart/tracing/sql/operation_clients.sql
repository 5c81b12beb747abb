-- uses: operations, card_holders
SELECT trans_id, trans_date, card_key, account_num, valid_to, client_id, passport_valid_to
FROM operations JOIN card_holders USING (card_key)
