-- uses: operations, card_holders, current_clients, current_blacklist
WITH activity AS (
    SELECT DISTINCT client_id, trans_id, trans_date, amt, oper_result
    FROM operations JOIN card_holders USING (card_key)
    WHERE trans_date IS NOT NULL
)
SELECT client_id, passport_num, entry_dt, count(*) FILTER (trans_date::DATE < entry_dt) AS ops_before,
       count(trans_date) - ops_before AS ops_since,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS' AND (entry_dt IS NULL OR trans_date::DATE >= entry_dt)), 0)
           ::DECIMAL(28, 2) AS accepted_amt_since
FROM current_clients JOIN current_blacklist USING (passport_num) LEFT JOIN activity USING (client_id)
GROUP BY client_id, passport_num, entry_dt
