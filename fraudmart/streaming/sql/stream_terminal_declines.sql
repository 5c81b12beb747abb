-- uses: timely_operations
SELECT terminal, date_trunc('hour', trans_date) AS window_start, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS declines,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS accepted_amt
FROM timely_operations
WHERE terminal IS NOT NULL
GROUP BY terminal, window_start
