-- uses: operations
SELECT trans_id, trans_date, card_key,
       trans_date - INTERVAL 1 HOUR AS conflicts_after, trans_date + INTERVAL 1 HOUR AS conflicts_before
FROM operations
