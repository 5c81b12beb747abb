-- uses: fraud_report
SELECT passport, count(*) AS hits,
       count(*) FILTER (rule_id = 1) AS bad_passport_hits, count(*) FILTER (rule_id = 2) AS expired_account_hits,
       count(*) FILTER (rule_id = 3) AS city_hop_hits, count(*) FILTER (rule_id = 4) AS amount_probing_hits,
       count(DISTINCT rule_id)::INT AS rules_hit, min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt,
       rank() OVER (ORDER BY rules_hit DESC, hits DESC) AS risk_rank
FROM fraud_report
WHERE passport IS NOT NULL
GROUP BY passport
