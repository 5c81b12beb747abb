-- uses: card_neighbours
SELECT card_key, trans_id, trans_date, terminal, city FROM card_neighbours WHERE city_conflict
