-- Every run's hits, of which each alert keeps those of the first run that found it.
-- uses: operations, card_owners, daily_clients, daily_terminals
WITH runs AS (
    SELECT day,
           (SELECT max(snapshot_date) FROM client_snapshots WHERE snapshot_date <= day) AS client_day,
           (SELECT max(snapshot_date) FROM terminal_snapshots WHERE snapshot_date <= day) AS terminal_day,
           (SELECT max(snapshot_date) FROM blacklist_snapshots WHERE snapshot_date <= day) AS list_day
    FROM (SELECT file_date AS day FROM card_transactions UNION SELECT snapshot_date FROM client_snapshots
          UNION SELECT snapshot_date FROM terminal_snapshots UNION SELECT snapshot_date FROM blacklist_snapshots)
), loaded AS (
    SELECT * FROM runs JOIN operations ON file_date <= day
), holders AS (
    SELECT day, card_key, valid_to, passport_num, passport_valid_to, phone,
           coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio,
           EXISTS (FROM blacklist_snapshots b WHERE b.snapshot_date = list_day AND b.passport_num = c.passport_num)
               AS blacklisted
    FROM runs JOIN daily_clients c ON snapshot_date = client_day JOIN card_owners USING (client_id)
), hops AS (
    SELECT day, card_key, trans_id, trans_date, 3 AS rule_id
    FROM (SELECT DISTINCT day, card_key, trans_id, trans_date, terminal, terminal_city AS city
          FROM loaded JOIN daily_terminals ON terminal_id = terminal AND snapshot_date = terminal_day
          WHERE trans_date IS NOT NULL)
    WINDOW journey AS (PARTITION BY day, card_key ORDER BY trans_date, trans_id NULLS FIRST, terminal)
    QUALIFY lag(city) OVER journey <> city AND trans_date - lag(trans_date) OVER journey < INTERVAL 1 HOUR
         OR lead(city) OVER journey <> city AND lead(trans_date) OVER journey - trans_date < INTERVAL 1 HOUR
), probes AS (
    SELECT day, card_key, trans_id, trans_date, 4 AS rule_id
    FROM (SELECT DISTINCT day, card_key, trans_id, trans_date, amt, oper_result
          FROM loaded
          WHERE trans_date IS NOT NULL)
    WINDOW tries AS (
        PARTITION BY day, card_key ORDER BY trans_date, trans_id NULLS FIRST, amt NULLS FIRST, oper_result NULLS FIRST)
    QUALIFY oper_result = 'SUCCESS'
        AND lag(oper_result, 1) OVER tries = 'REJECT' AND lag(amt, 1) OVER tries > amt
        AND lag(oper_result, 2) OVER tries = 'REJECT' AND lag(amt, 2) OVER tries > lag(amt, 1) OVER tries
        AND lag(oper_result, 3) OVER tries = 'REJECT' AND lag(amt, 3) OVER tries > lag(amt, 2) OVER tries
        AND trans_date - lag(trans_date, 3) OVER tries <= INTERVAL 20 MINUTE
), candidates AS (
    SELECT day, card_key, trans_id, trans_date, unnest([1, 2]) AS rule_id FROM loaded
    UNION ALL SELECT * FROM hops
    UNION ALL SELECT * FROM probes
)
SELECT DISTINCT trans_id, rule_id, trans_date AS event_dt, passport_num AS passport, fio, phone,
       ['bad_passport', 'expired_account', 'city_hop', 'amount_probing'][rule_id] AS event_type,
       day + INTERVAL 22 HOUR AS report_dt
FROM candidates JOIN holders USING (day, card_key)
WHERE CASE rule_id WHEN 1 THEN passport_valid_to < trans_date OR blacklisted WHEN 2 THEN valid_to < trans_date
                   ELSE true END
QUALIFY day = min(day) OVER (PARTITION BY trans_id, trans_date, rule_id)
