-- uses: card_owners, current_clients, current_blacklist
SELECT DISTINCT card_key, account_num, valid_to, client_id, fio, passport_num, passport_valid_to, phone,
       coalesce(passport_num IN (SELECT passport_num FROM current_blacklist), false) AS blacklisted
FROM card_owners JOIN current_clients USING (client_id)
