-- uses: routed_files
WITH delivered AS (
    SELECT regexp_extract(file_path, '^data/([^/]+)/', 1) AS branch, file_date, feed, landed_at
    FROM routed_files
    WHERE loadable AND branch <> ''
), expected AS (
    SELECT * FROM (SELECT DISTINCT branch FROM delivered), (SELECT DISTINCT file_date FROM delivered),
                  unnest(['transactions', 'terminals', 'passport_blacklist']) feeds(feed)
)
SELECT branch, file_date, feed, if(count(landed_at) = 0, 'missing', 'repeated') AS status,
       count(landed_at) AS files, max(landed_at) AS last_landed_at
FROM expected LEFT JOIN delivered USING (branch, file_date, feed)
GROUP BY branch, file_date, feed
HAVING files <> 1
