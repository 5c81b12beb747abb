-- Every pair of a card row and a row of its account, repeats included.
-- uses: card_rows
SELECT card_key, account_num, valid_to, nullif(client, '') AS client_id FROM card_rows JOIN accounts USING (account_num)
