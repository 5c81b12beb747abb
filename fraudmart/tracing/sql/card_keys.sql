SELECT card_num, nullif(replace(card_num, ' ', ''), '') AS card_key, count(*) AS operations
FROM card_transactions
GROUP BY card_num
