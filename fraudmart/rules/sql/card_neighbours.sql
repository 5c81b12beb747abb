-- uses: operations, current_terminals
WITH visits AS (
    SELECT DISTINCT card_key, trans_id, trans_date, terminal, terminal_city AS city
    FROM operations JOIN current_terminals ON terminal_id = terminal
    WHERE card_key IS NOT NULL AND trans_date IS NOT NULL
)
SELECT *, lag(city) OVER journey AS prev_city, lag(trans_date) OVER journey AS prev_date,
       lead(city) OVER journey AS next_city, lead(trans_date) OVER journey AS next_date,
       coalesce(prev_city <> city AND trans_date - prev_date < INTERVAL 1 HOUR
                OR next_city <> city AND next_date - trans_date < INTERVAL 1 HOUR, false) AS city_conflict
FROM visits
WINDOW journey AS (PARTITION BY card_key ORDER BY trans_date, trans_id NULLS FIRST, terminal)
