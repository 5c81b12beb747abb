-- uses: operations
SELECT card_key, count(*) AS operations, avg(ln(1 + abs(amt::DOUBLE))) AS mean_log_amt,
       count(*) FILTER (oper_type = 'CASH_OUT') / count(*) AS cash_share,
       count(*) FILTER (oper_result = 'REJECT') / count(*) AS decline_share
FROM operations
WHERE card_key IS NOT NULL AND amt IS NOT NULL
GROUP BY card_key
HAVING count(*) >= 5
