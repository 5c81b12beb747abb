-- uses: fraud_report
SELECT ['day_rule', 'day', 'rule', 'total'][grouping(event_day, rule_id) + 1] AS group_level, event_day, rule_id,
       count(*) AS hits, count(DISTINCT trans_id) AS transaction_count, count(DISTINCT passport) AS passport_count
FROM (SELECT *, event_dt::DATE AS event_day FROM fraud_report)
GROUP BY CUBE (event_day, rule_id)
