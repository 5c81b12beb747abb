-- uses: terminal_rows, terminal_versions
WITH days AS (
    SELECT DISTINCT snapshot_date FROM terminal_snapshots
), moments AS (
    SELECT DISTINCT terminal, trans_date,
           (SELECT max(snapshot_date) FROM days WHERE snapshot_date + INTERVAL 22 HOUR <= trans_date) AS in_force
    FROM card_transactions
), candidates AS (
    SELECT terminal, trans_date, terminal_type, terminal_city, 'snapshot' AS found_in
    FROM moments JOIN terminal_rows ON terminal_id = terminal AND snapshot_date = in_force
    UNION ALL
    SELECT terminal, trans_date, terminal_type, terminal_city, 'history'
    FROM moments JOIN terminal_versions ON terminal_id = terminal
    WHERE in_force IS NULL AND deleted_flg = 0 AND trans_date BETWEEN effective_from AND effective_to
), chosen AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY terminal, trans_date ORDER BY terminal_type DESC, terminal_city DESC) = 1
)
SELECT trans_id, trans_date, nullif(terminal, '') AS terminal, terminal_type, terminal_city, found_in
FROM card_transactions LEFT JOIN chosen USING (terminal, trans_date)
