SELECT replace(card_num, ' ', '') AS card_key, nullif(account_num, '') AS account_num FROM cards WHERE card_key <> ''
