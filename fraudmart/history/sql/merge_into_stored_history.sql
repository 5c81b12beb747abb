-- uses: closed_old_versions, snapshot_diff, first_merge_time
SELECT * FROM closed_old_versions
UNION ALL
SELECT COLUMNS('^terminal_'), run_at::VARCHAR, '9999-12-31 23:59:59', (change_type = 'deleted')::INT
FROM snapshot_diff, first_merge_time
