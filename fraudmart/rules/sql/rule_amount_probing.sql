-- uses: successful_probes, card_holders
SELECT DISTINCT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone
FROM successful_probes JOIN card_holders USING (card_key)
