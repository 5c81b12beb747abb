-- uses: snapshot_diff, first_merge_time
SELECT COLUMNS('^terminal_'), run_at::VARCHAR AS effective_from, '9999-12-31 23:59:59' AS effective_to, 1 AS deleted_flg
FROM snapshot_diff, first_merge_time
WHERE change_type = 'deleted'
