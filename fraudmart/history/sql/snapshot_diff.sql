-- uses: daily_terminals, terminal_versions, first_merge_time
WITH delivered AS (
    SELECT terminal_id, struct_pack(terminal_type, terminal_city, terminal_address) AS state
    FROM daily_terminals, first_merge_time
    WHERE snapshot_date = run_at::DATE
), live AS (
    SELECT terminal_id, struct_pack(terminal_type, terminal_city, terminal_address) AS state
    FROM terminal_versions, first_merge_time
    WHERE terminal_id IS NOT NULL AND deleted_flg = 0 AND run_at BETWEEN effective_from AND effective_to
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id ORDER BY terminal_type DESC, terminal_city DESC, terminal_address DESC) = 1
)
SELECT terminal_id,
       CASE WHEN live.state IS NULL THEN 'new' WHEN delivered.state IS NULL THEN 'deleted' ELSE 'updated' END
           AS change_type,
       unnest(coalesce(delivered.state, live.state))
FROM delivered FULL JOIN live USING (terminal_id)
WHERE delivered.state IS DISTINCT FROM live.state
