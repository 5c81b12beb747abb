-- An empty table gives no rows here, where the job gives rows of zeros.
WITH texts AS (
    SELECT 'card_transactions' AS table_name, column_name, text FROM card_transactions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (card_num, oper_type, oper_result, terminal))
    UNION ALL SELECT 'cards', column_name, text FROM cards
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (card_num, account_num))
    UNION ALL SELECT 'accounts', column_name, text FROM accounts
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (account_num, client))
    UNION ALL SELECT 'client_snapshots', column_name, text FROM client_snapshots
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (client_id, last_name, first_name, patronymic, passport_num, phone))
    UNION ALL SELECT 'terminal_snapshots', column_name, text FROM terminal_snapshots
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (terminal_id, terminal_type, terminal_city, terminal_address))
    UNION ALL SELECT 'blacklist_snapshots', 'passport_num', passport_num FROM blacklist_snapshots
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count,
       count(*) FILTER (starts_with(text, ' ') OR ends_with(text, ' ')) AS padded_count,
       count(*) FILTER (length(text) > 128) AS too_long_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length
FROM texts
GROUP BY table_name, column_name
