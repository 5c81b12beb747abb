-- uses: card_neighbours, card_holders
SELECT DISTINCT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone
FROM card_neighbours JOIN card_holders USING (card_key)
WHERE city_conflict
