-- uses: attempts
SELECT card_key, trans_id, trans_date, amt,
       lag(trans_date, 3) OVER tries AS first_dt, lag(amt, 3) OVER tries AS first_amt
FROM attempts
WINDOW tries AS (
    PARTITION BY card_key ORDER BY trans_date, trans_id NULLS FIRST, amt NULLS FIRST, oper_result NULLS FIRST)
QUALIFY oper_result = 'SUCCESS'
    AND lag(oper_result, 1) OVER tries = 'REJECT' AND lag(amt, 1) OVER tries > amt
    AND lag(oper_result, 2) OVER tries = 'REJECT' AND lag(amt, 2) OVER tries > lag(amt, 1) OVER tries
    AND lag(oper_result, 3) OVER tries = 'REJECT' AND lag(amt, 3) OVER tries > lag(amt, 2) OVER tries
    AND trans_date - first_dt <= INTERVAL 20 MINUTE
