-- uses: alerts
SELECT * FROM alerts WHERE rule_id IN (1, 2)
