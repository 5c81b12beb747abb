-- uses: stamped_transactions
SELECT * FROM stamped_transactions
