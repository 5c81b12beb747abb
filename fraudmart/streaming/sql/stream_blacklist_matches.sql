-- uses: operations, card_holders
SELECT DISTINCT trans_id, trans_date, client_id, passport_num, entry_dt
FROM operations JOIN card_holders USING (card_key) JOIN blacklist_snapshots USING (passport_num)
WHERE abs(trans_date::DATE - entry_dt) <= 3
