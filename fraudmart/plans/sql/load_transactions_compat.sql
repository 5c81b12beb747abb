-- uses: load_transactions
SELECT trans_id, strftime(trans_date, '%Y-%m-%d %H:%M:%S') AS trans_date, round(amt)::DECIMAL(18, 0) AS amt,
       card_num, oper_type, oper_result, terminal, create_dt, update_dt
FROM load_transactions
