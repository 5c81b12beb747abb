-- uses: operations, card_holders, current_terminals
SELECT DISTINCT trans_id, trans_date, amt, oper_result, card_key, account_num, valid_to, client_id, fio,
       passport_num, passport_valid_to, phone, terminal_city, blacklisted
FROM operations JOIN card_holders USING (card_key) LEFT JOIN current_terminals ON terminal_id = terminal
