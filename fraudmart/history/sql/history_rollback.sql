SELECT * REPLACE (
    strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
    CASE WHEN effective_to > TIMESTAMP '2024-01-31 23:59:00' THEN '9999-12-31 23:59:59'
         ELSE strftime(effective_to, '%Y-%m-%d %H:%M:%S') END AS effective_to)
FROM terminal_history
WHERE effective_from IS NULL OR effective_from <= TIMESTAMP '2024-02-01 00:00:00'
