-- uses: snapshot_diff
SELECT * EXCLUDE (change_type) FROM snapshot_diff WHERE change_type = 'deleted'
