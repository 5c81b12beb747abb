-- uses: card_neighbours
SELECT limit_minutes, (SELECT count(*) FROM card_neighbours) AS checked_rows,
       count(card_key) AS flagged_rows, count(DISTINCT card_key) AS flagged_cards
FROM unnest([5, 15, 30, 60, 120, 240]) limits(limit_minutes)
LEFT JOIN card_neighbours
    ON prev_city <> city AND trans_date - prev_date < to_minutes(limit_minutes)
    OR next_city <> city AND next_date - trans_date < to_minutes(limit_minutes)
GROUP BY limit_minutes
