-- uses: daily_clients, daily_terminals, blacklist_rows
WITH states AS (
    SELECT 'clients' AS feed, snapshot_date, client_id AS key_value,
           to_json([last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
                    passport_valid_to::VARCHAR, phone]) AS state
    FROM daily_clients
    UNION ALL
    SELECT 'terminals', snapshot_date, terminal_id, to_json([terminal_type, terminal_city, terminal_address])
    FROM daily_terminals
    UNION ALL
    SELECT 'blacklist', snapshot_date, passport_num, to_json([max(entry_dt)])
    FROM blacklist_rows WHERE passport_num IS NOT NULL GROUP BY snapshot_date, passport_num
), days AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY feed ORDER BY snapshot_date) AS previous_date
    FROM (SELECT 'clients' AS feed, snapshot_date FROM client_snapshots
          UNION SELECT 'terminals', snapshot_date FROM terminal_snapshots
          UNION SELECT 'blacklist', snapshot_date FROM blacklist_snapshots)
), counts AS (
    SELECT days.feed, days.snapshot_date, count(today.state) AS key_count, count(earlier.state) AS kept,
           count(*) FILTER (today.state <> earlier.state) AS updated_keys,
           lag(key_count, 1, 0) OVER (PARTITION BY days.feed ORDER BY days.snapshot_date) AS previous_count
    FROM days
    LEFT JOIN states today ON today.feed = days.feed AND today.snapshot_date = days.snapshot_date
    LEFT JOIN states earlier
        ON earlier.feed = days.feed AND earlier.snapshot_date = previous_date AND earlier.key_value = today.key_value
    GROUP BY days.feed, days.snapshot_date
)
SELECT feed, snapshot_date, key_count, key_count - kept AS new_keys, updated_keys,
       previous_count - kept AS deleted_keys, deleted_keys * 10 > previous_count AS mass_deletion
FROM counts
