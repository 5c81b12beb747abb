SELECT nullif(account_num, '') AS account_num, valid_to, nullif(client, '') AS client, create_dt, update_dt
FROM accounts
