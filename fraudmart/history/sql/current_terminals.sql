-- uses: daily_terminals
SELECT * FROM daily_terminals WHERE snapshot_date = (SELECT max(snapshot_date) FROM terminal_snapshots)
