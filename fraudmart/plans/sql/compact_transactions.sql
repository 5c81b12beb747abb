-- uses: conformed_transactions
SELECT *, trans_date::DATE AS event_day FROM conformed_transactions
