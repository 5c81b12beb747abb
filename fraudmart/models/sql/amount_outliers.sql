-- uses: operations
WITH payments AS (
    SELECT DISTINCT card_key, trans_id, trans_date, amt FROM operations WHERE card_key IS NOT NULL AND amt > 0
), medians AS (
    SELECT card_key, list(amt ORDER BY amt)[(count(*) + 1) // 2] AS median_amt
    FROM payments
    GROUP BY card_key
    HAVING count(*) >= 10
), spreads AS (
    SELECT card_key, median_amt, list_sort(list(abs(amt - median_amt)))[(count(*) + 1) // 2] AS spread_amt
    FROM payments JOIN medians USING (card_key)
    GROUP BY card_key, median_amt
)
SELECT * FROM payments JOIN spreads USING (card_key)
WHERE spread_amt > 0 AND amt > median_amt + 10 * spread_amt::DECIMAL(28, 2)
