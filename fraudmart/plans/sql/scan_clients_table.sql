-- uses: client_rows
SELECT * EXCLUDE (create_dt, snapshot_date), create_dt AS effective_from
FROM client_rows
WHERE snapshot_date = (SELECT max(snapshot_date) FROM client_snapshots)
