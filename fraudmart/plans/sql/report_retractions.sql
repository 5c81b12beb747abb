-- uses: daily_replay, fraud_report
SELECT * FROM daily_replay published
WHERE NOT EXISTS (
    FROM fraud_report standing
    WHERE standing.rule_id = published.rule_id
      AND standing.trans_id IS NOT DISTINCT FROM published.trans_id
      AND standing.event_dt IS NOT DISTINCT FROM published.event_dt)
