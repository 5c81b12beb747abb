-- uses: client_rows, terminal_rows, blacklist_rows
WITH all_rows AS (
    SELECT 'clients' AS feed, snapshot_date, client_id AS key_value, to_json(client_rows) AS whole FROM client_rows
    UNION ALL SELECT 'terminals', snapshot_date, terminal_id, to_json(terminal_rows) FROM terminal_rows
    UNION ALL SELECT 'blacklist', snapshot_date, passport_num, to_json(blacklist_rows) FROM blacklist_rows
)
SELECT feed, snapshot_date, key_value,
       CASE WHEN key_value IS NULL THEN 'null_key' WHEN count(DISTINCT whole) > 1 THEN 'conflict' ELSE 'repeat' END
           AS problem,
       count(*) AS row_count, count(DISTINCT whole) AS variants
FROM all_rows
GROUP BY feed, snapshot_date, key_value
HAVING key_value IS NULL OR row_count > 1
