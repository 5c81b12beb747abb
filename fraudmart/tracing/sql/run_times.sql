SELECT file_date, count(*) AS operations, file_date + INTERVAL 22 HOUR AS run_at,
       run_at - INTERVAL 1 MINUTE AS closes_at, '9999-12-31 23:59:59' AS open_until
FROM card_transactions
GROUP BY file_date
