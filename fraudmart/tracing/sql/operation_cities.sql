-- uses: operations, current_terminals
SELECT trans_id, trans_date, card_key, terminal, terminal_city AS city
FROM operations JOIN current_terminals ON terminal_id = terminal
