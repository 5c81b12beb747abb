-- uses: operations, card_owners, client_rows
WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date)::INT AS run_no,
           (SELECT max(snapshot_date) FROM client_snapshots WHERE snapshot_date <= run_date) AS snapshot_date,
           (SELECT max(snapshot_date) FROM blacklist_snapshots WHERE snapshot_date <= run_date) AS list_date
    FROM (SELECT DISTINCT file_date AS run_date FROM card_transactions)
), matches AS (
    SELECT run_date, valid_to < trans_date AS bad_account,
           passport_valid_to < trans_date OR EXISTS (
               FROM blacklist_snapshots b WHERE b.snapshot_date = list_date AND b.passport_num = c.passport_num
           ) AS bad_passport
    FROM runs JOIN operations ON file_date <= run_date
    JOIN card_owners USING (card_key) JOIN client_rows c USING (client_id, snapshot_date)
)
SELECT run_date, run_no, rule_id,
       run_no * run_no * count(*) FILTER (if(rule_id = 1, bad_passport, bad_account)) AS appended_rows,
       sum(appended_rows) OVER (PARTITION BY rule_id ORDER BY run_date)::BIGINT AS report_rows
FROM (SELECT *, unnest([1, 2]) AS rule_id FROM runs) LEFT JOIN matches USING (run_date)
GROUP BY run_date, run_no, rule_id
