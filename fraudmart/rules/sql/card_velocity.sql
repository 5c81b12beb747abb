-- uses: attempts
SELECT DISTINCT card_key, trans_date, count(*) OVER recent AS operations,
       count(*) FILTER (oper_result = 'REJECT') OVER recent AS declines,
       coalesce(sum(amt) OVER recent, 0)::DECIMAL(28, 2) AS total_amt
FROM attempts
WINDOW recent AS (PARTITION BY card_key ORDER BY trans_date RANGE INTERVAL 20 MINUTE PRECEDING)
QUALIFY count(*) OVER recent > 3
