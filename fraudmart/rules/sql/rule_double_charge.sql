-- uses: operations, card_holders
WITH payments AS (
    SELECT DISTINCT card_key, terminal, amt, trans_date, trans_id FROM operations WHERE oper_result = 'SUCCESS'
), repeats AS (
    SELECT * FROM payments
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW alike AS (PARTITION BY card_key, terminal, amt ORDER BY trans_date, trans_id)
    QUALIFY lag(trans_id) OVER alike <> trans_id AND trans_date - lag(trans_date) OVER alike <= INTERVAL 1 MINUTE
)
SELECT DISTINCT trans_id, trans_date AS event_dt, passport_num AS passport, fio, phone
FROM repeats JOIN card_holders USING (card_key)
