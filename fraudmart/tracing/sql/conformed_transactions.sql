-- uses: operations
SELECT * EXCLUDE (card_key) FROM operations
