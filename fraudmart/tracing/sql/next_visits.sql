-- uses: card_neighbours
SELECT trans_id, trans_date, card_key, terminal, next_city, next_date FROM card_neighbours
