-- uses: rule_bad_passport, rule_expired_account, rule_city_hop, rule_amount_probing
SELECT trans_id, rule_id, event_dt, passport, fio, phone, event_type
FROM (SELECT *, 1 AS rule_id, 'bad_passport' AS event_type FROM rule_bad_passport
      UNION ALL SELECT *, 2, 'expired_account' FROM rule_expired_account
      UNION ALL SELECT *, 3, 'city_hop' FROM rule_city_hop
      UNION ALL SELECT *, 4, 'amount_probing' FROM rule_amount_probing)
