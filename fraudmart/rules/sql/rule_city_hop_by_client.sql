-- uses: operations, card_holders, current_terminals
WITH visits AS (
    SELECT DISTINCT client_id, trans_id, trans_date, terminal, terminal_city AS city
    FROM operations JOIN card_holders USING (card_key) JOIN current_terminals ON terminal_id = terminal
    WHERE trans_date IS NOT NULL
)
SELECT * FROM visits
WINDOW journey AS (PARTITION BY client_id ORDER BY trans_date, trans_id NULLS FIRST, terminal)
QUALIFY lag(city) OVER journey <> city AND trans_date - lag(trans_date) OVER journey < INTERVAL 1 HOUR
     OR lead(city) OVER journey <> city AND lead(trans_date) OVER journey - trans_date < INTERVAL 1 HOUR
