-- uses: card_neighbours
SELECT trans_id, trans_date, card_key, terminal, prev_city, prev_date FROM card_neighbours
