-- uses: conformed_transactions
SELECT *, file_date + INTERVAL 22 HOUR AS create_dt, create_dt AS update_dt FROM conformed_transactions
