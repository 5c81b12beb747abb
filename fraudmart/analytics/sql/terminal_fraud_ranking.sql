-- uses: fraud_report, current_terminals
WITH counts AS (
    SELECT terminal_city, terminal_id, count(DISTINCT trans_id) AS operations,
           count(DISTINCT trans_id) FILTER (trans_id IN (SELECT trans_id FROM fraud_report)) AS flagged
    FROM current_terminals JOIN card_transactions ON terminal = terminal_id
    GROUP BY terminal_city, terminal_id
)
SELECT terminal_city,
       row_number() OVER (PARTITION BY terminal_city ORDER BY flagged DESC, operations, terminal_id)::INT AS city_rank,
       terminal_id, operations, flagged, flagged / operations AS flagged_share
FROM counts
WHERE flagged > 0
QUALIFY city_rank <= 10
