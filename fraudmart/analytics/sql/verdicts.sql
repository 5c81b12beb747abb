SELECT trans_id, is_fraud FROM fraud_labels
WHERE trans_id IS NOT NULL AND is_fraud IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY decided_dt DESC NULLS LAST, is_fraud DESC) = 1
