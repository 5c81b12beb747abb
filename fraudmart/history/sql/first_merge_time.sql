SELECT min(snapshot_date) + INTERVAL 22 HOUR AS run_at FROM terminal_snapshots
