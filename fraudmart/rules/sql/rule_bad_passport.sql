-- uses: operations, card_holders
SELECT DISTINCT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone
FROM operations JOIN card_holders USING (card_key)
WHERE passport_valid_to < trans_date OR blacklisted
