SELECT trans_id, trans_date, strftime(trans_date, '%d-%m-%Y %H:%M:%S') AS day_first FROM card_transactions
