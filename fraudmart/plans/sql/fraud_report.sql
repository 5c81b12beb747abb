-- uses: alerts
SELECT *, (SELECT max(file_date) FROM card_transactions) + INTERVAL 22 HOUR AS report_dt FROM alerts
