-- uses: operations, verdicts
WITH visits AS (
    SELECT *, min(trans_date) FILTER (is_fraud = 1) OVER (PARTITION BY card_key) AS first_fraud
    FROM operations LEFT JOIN verdicts USING (trans_id)
    WHERE card_key IS NOT NULL AND trans_date IS NOT NULL
)
SELECT terminal, count(DISTINCT card_key) AS card_count,
       count(DISTINCT card_key) FILTER (trans_date < first_fraud) AS victim_count,
       victim_count / card_count AS victim_share
FROM visits
WHERE terminal IS NOT NULL
GROUP BY terminal
HAVING victim_count >= 3
