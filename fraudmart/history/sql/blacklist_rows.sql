SELECT entry_dt, nullif(passport_num, '') AS passport_num, snapshot_date FROM blacklist_snapshots
