WITH clients AS (
    SELECT nullif(client_id, '') AS client_id, nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
           nullif(patronymic, '') AS patronymic, date_of_birth, nullif(passport_num, '') AS passport_num,
           passport_valid_to, nullif(phone, '') AS phone, create_dt, snapshot_date
    FROM client_snapshots
), terminals AS (
    SELECT nullif(terminal_id, '') AS terminal_id, nullif(terminal_type, '') AS terminal_type,
           nullif(terminal_city, '') AS terminal_city, nullif(terminal_address, '') AS terminal_address, snapshot_date
    FROM terminal_snapshots
), sent AS (
    SELECT 'clients' AS feed, client_id AS key, * FROM clients
    UNION ALL BY NAME SELECT 'terminals' AS feed, terminal_id AS key, * FROM terminals
    UNION ALL BY NAME
    SELECT 'blacklist' AS feed, nullif(passport_num, '') AS key, key AS passport_num, entry_dt, snapshot_date
    FROM blacklist_snapshots
), ranked AS (
    SELECT *, key IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY feed, snapshot_date, key
        ORDER BY last_name DESC, first_name DESC, patronymic DESC, date_of_birth DESC, passport_num DESC,
                 passport_valid_to DESC, phone DESC, create_dt DESC, terminal_type DESC, terminal_city DESC,
                 terminal_address DESC, entry_dt DESC) AS kept
    FROM (SELECT *, count(*) AS times FROM sent GROUP BY ALL)
)
SELECT feed, snapshot_date, * EXCLUDE (feed, snapshot_date, key, times, kept),
       CASE WHEN key IS NULL THEN 'null_key' WHEN kept THEN 'repeat' ELSE 'conflict' END AS reason,
       times - kept::INT AS copies
FROM ranked
WHERE copies > 0
