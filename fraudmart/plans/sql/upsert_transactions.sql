-- uses: operations
SELECT * EXCLUDE (card_key), min(file_date) OVER (PARTITION BY trans_id) + INTERVAL 22 HOUR AS create_dt,
       file_date + INTERVAL 22 HOUR AS update_dt
FROM operations
WHERE trans_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trans_id
    ORDER BY file_date DESC, trans_date DESC, amt DESC, card_num DESC, oper_type DESC, oper_result DESC,
             terminal DESC) = 1
