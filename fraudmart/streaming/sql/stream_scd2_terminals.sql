-- uses: daily_terminals
WITH days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM terminal_snapshots)
), states AS (
    SELECT terminal_id, snapshot_date, next_date, struct_pack(terminal_type, terminal_city, terminal_address) AS state
    FROM daily_terminals JOIN days USING (snapshot_date)
), changes AS (
    SELECT coalesce(today.terminal_id, earlier.terminal_id) AS terminal_id,
           coalesce(today.state, earlier.state) AS state,
           coalesce(today.snapshot_date, earlier.next_date) + INTERVAL 22 HOUR AS run_at,
           (today.terminal_id IS NULL)::INT AS deleted_flg
    FROM states today
    FULL JOIN states earlier ON today.terminal_id = earlier.terminal_id AND today.snapshot_date = earlier.next_date
    WHERE run_at IS NOT NULL AND today.state IS DISTINCT FROM earlier.state
)
SELECT terminal_id, state.*, run_at::VARCHAR AS effective_from,
       coalesce((lead(run_at) OVER (PARTITION BY terminal_id ORDER BY run_at) - INTERVAL 1 MINUTE)::VARCHAR,
                '9999-12-31 23:59:59') AS effective_to,
       deleted_flg
FROM changes
