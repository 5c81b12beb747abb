-- uses: operations, card_owners, daily_clients
WITH client_days AS (
    SELECT DISTINCT snapshot_date FROM client_snapshots
), list_days AS (
    SELECT DISTINCT snapshot_date FROM blacklist_snapshots
), dated AS (
    SELECT *,
           coalesce((SELECT max(snapshot_date) FROM client_days WHERE snapshot_date + INTERVAL 22 HOUR <= trans_date),
                    (SELECT min(snapshot_date) FROM client_days)) AS snapshot_date,
           coalesce((SELECT max(snapshot_date) FROM list_days WHERE snapshot_date + INTERVAL 22 HOUR <= trans_date),
                    (SELECT min(snapshot_date) FROM list_days)) AS list_date
    FROM operations
    WHERE trans_date IS NOT NULL
), judged AS (
    SELECT trans_id, trans_date AS event_dt, client_id, passport_num AS passport,
           coalesce(passport_valid_to < trans_date, false) AS expired,
           EXISTS (FROM blacklist_snapshots b
                   WHERE b.snapshot_date = list_date AND b.passport_num = c.passport_num
                     AND (entry_dt IS NULL OR entry_dt <= trans_date::DATE)) AS listed
    FROM dated JOIN card_owners USING (card_key) JOIN daily_clients c USING (client_id, snapshot_date)
)
SELECT DISTINCT * FROM judged WHERE expired OR listed
