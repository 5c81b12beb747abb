-- uses: timely_operations
WITH marked AS (
    SELECT *, coalesce(trans_date - lag(trans_date) OVER (PARTITION BY card_key ORDER BY trans_date)
                       > INTERVAL 20 MINUTE, true) AS opens
    FROM timely_operations
    WHERE card_key IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_key ORDER BY trans_date) AS burst_no FROM marked
)
SELECT card_key, min(trans_date) AS start_dt, max(trans_date) AS end_dt, count(*) AS operations,
       count(*) FILTER (oper_result = 'REJECT') AS declines, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
FROM numbered
GROUP BY card_key, burst_no
HAVING count(*) > 3
