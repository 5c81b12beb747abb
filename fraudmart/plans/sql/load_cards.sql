SELECT nullif(card_num, '') AS card_num, nullif(account_num, '') AS account_num, create_dt, update_dt FROM cards
