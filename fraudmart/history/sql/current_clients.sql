-- uses: daily_clients
SELECT *, coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio
FROM daily_clients
WHERE snapshot_date = (SELECT max(snapshot_date) FROM client_snapshots)
