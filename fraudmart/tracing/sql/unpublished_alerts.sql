-- uses: alerts
SELECT * FROM alerts
