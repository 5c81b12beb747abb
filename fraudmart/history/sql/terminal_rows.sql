SELECT nullif(COLUMNS('^terminal_'), ''), snapshot_date FROM terminal_snapshots
