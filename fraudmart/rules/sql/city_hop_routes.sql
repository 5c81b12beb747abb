-- uses: card_neighbours
SELECT city AS from_city, next_city AS to_city, count(*) AS hops, count(DISTINCT card_key) AS card_count,
       min(epoch(next_date - trans_date)) AS min_gap_seconds, avg(epoch(next_date - trans_date)) AS mean_gap_seconds
FROM card_neighbours
WHERE next_city <> city AND next_date - trans_date < INTERVAL 1 HOUR
GROUP BY city, next_city
