-- uses: fraud_report
SELECT * FROM fraud_report WHERE rule_id = 2
