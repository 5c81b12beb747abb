SELECT passport_num, max(entry_dt) AS entry_dt
FROM blacklist_snapshots
WHERE passport_num <> '' AND snapshot_date = (SELECT max(snapshot_date) FROM blacklist_snapshots)
GROUP BY passport_num
