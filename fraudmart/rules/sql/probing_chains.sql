-- uses: attempts
WITH marked AS (
    SELECT *, row_number() OVER tries AS place,
           coalesce(lag(oper_result) OVER tries = 'REJECT' AND oper_result IN ('REJECT', 'SUCCESS')
                    AND amt < lag(amt) OVER tries
                    AND trans_date - lag(trans_date) OVER tries <= INTERVAL 20 MINUTE, false) AS continues
    FROM attempts
    WINDOW tries AS (
        PARTITION BY card_key ORDER BY trans_date, trans_id NULLS FIRST, amt NULLS FIRST, oper_result NULLS FIRST)
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY card_key ORDER BY place) AS chain_no FROM marked
)
SELECT card_key, first(trans_date ORDER BY place) AS start_dt, last(trans_date ORDER BY place) AS end_dt,
       count(*) FILTER (oper_result = 'REJECT') AS declines,
       first(amt ORDER BY place) AS first_amt, last(amt ORDER BY place) AS last_amt,
       last(trans_id ORDER BY place) AS last_trans_id, last(oper_result ORDER BY place) = 'SUCCESS' AS succeeded
FROM numbered
GROUP BY card_key, chain_no
HAVING declines >= 3
