-- uses: operations
WITH counted AS (
    SELECT * FROM operations WHERE terminal IS NOT NULL AND trans_date < file_date + INTERVAL 22 HOUR
), windowed AS (
    SELECT *, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(unnest([0, 20, 40])) AS window_start FROM counted
)
SELECT terminal, window_start, count(*) AS operations, count(*) FILTER (oper_result = 'REJECT') AS declines
FROM windowed
WHERE window_start + INTERVAL 90 MINUTE <= (SELECT max(trans_date) FROM counted)
GROUP BY terminal, window_start
HAVING declines >= 3 AND 2 * declines > count(*)
