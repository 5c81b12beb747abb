-- The inherited rows, with the open ones of changed terminals ended.
-- uses: snapshot_diff, first_merge_time
SELECT * EXCLUDE (run_at) REPLACE (
    strftime(effective_from, '%Y-%m-%d %H:%M:%S') AS effective_from,
    strftime(if(effective_to = TIMESTAMP '9999-12-31 23:59:59'
                AND terminal_id IN (SELECT terminal_id FROM snapshot_diff),
                run_at - INTERVAL 1 MINUTE, effective_to), '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM terminal_history, first_merge_time
