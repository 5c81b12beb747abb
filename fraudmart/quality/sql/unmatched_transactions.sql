-- uses: operations, card_rows, card_owners, card_holders, current_terminals
SELECT * FROM (
    SELECT trans_id, trans_date, card_key, terminal, file_date,
           CASE WHEN card_key IS NULL THEN 'no_card_number'
                WHEN card_key NOT IN (SELECT card_key FROM card_rows) THEN 'unknown_card'
                WHEN card_key NOT IN (SELECT card_key FROM card_owners) THEN 'unknown_account'
                WHEN card_key NOT IN (SELECT card_key FROM card_holders) THEN 'unknown_client'
                WHEN NOT EXISTS (FROM current_terminals WHERE terminal_id = terminal) THEN 'unknown_terminal'
           END AS reason
    FROM operations)
WHERE reason IS NOT NULL
