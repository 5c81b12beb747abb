-- uses: fraud_report, verdicts
WITH ids AS (
    SELECT *, count(*) OVER (PARTITION BY trans_id) AS rule_count
    FROM (SELECT DISTINCT trans_id, rule_id FROM fraud_report WHERE trans_id IS NOT NULL)
), fraud AS (
    SELECT count(*) AS all_fraud FROM verdicts
    WHERE is_fraud = 1 AND trans_id IN (SELECT trans_id FROM card_transactions)
)
SELECT rule_id, count(trans_id) AS flagged, count(*) FILTER (rule_count = 1) AS only_this_rule,
       count(is_fraud) AS reviewed, count(*) FILTER (is_fraud = 1) AS confirmed,
       confirmed / nullif(reviewed, 0) AS precision_rate, confirmed / nullif(all_fraud, 0) AS recall_rate
FROM (SELECT unnest([1, 2, 3, 4]) AS rule_id, all_fraud FROM fraud)
LEFT JOIN ids USING (rule_id) LEFT JOIN verdicts USING (trans_id)
GROUP BY rule_id, all_fraud
