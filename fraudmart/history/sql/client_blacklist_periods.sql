-- uses: daily_clients
WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no,
           (SELECT max(b.snapshot_date) FROM blacklist_snapshots b WHERE b.snapshot_date <= c.snapshot_date)
               AS list_date
    FROM (SELECT DISTINCT snapshot_date FROM client_snapshots) c
), listed AS (
    SELECT client_id, passport_num, snapshot_date,
           day_no - row_number() OVER (PARTITION BY client_id, passport_num ORDER BY snapshot_date) AS run
    FROM daily_clients c JOIN days USING (snapshot_date)
    WHERE EXISTS (FROM blacklist_snapshots b WHERE b.passport_num = c.passport_num AND b.snapshot_date = list_date)
)
SELECT client_id, passport_num, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
       count(*) AS day_count, max(snapshot_date) = (SELECT max(snapshot_date) FROM days) AS ongoing
FROM listed
GROUP BY client_id, passport_num, run
