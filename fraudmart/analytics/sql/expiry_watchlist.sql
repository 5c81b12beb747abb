-- uses: card_rows, card_owners, current_clients
WITH documents AS (
    SELECT client_id, 'passport' AS kind, passport_num AS document_num, passport_valid_to AS ends_at, phone,
           (SELECT count(DISTINCT card_key) FROM card_owners o WHERE o.client_id = c.client_id) AS card_count,
           snapshot_date + INTERVAL 22 HOUR AS run_at
    FROM current_clients c
    UNION
    SELECT client_id, 'account', nullif(account_num, ''), valid_to, phone,
           (SELECT count(DISTINCT card_key) FROM card_rows r WHERE r.account_num = a.account_num),
           snapshot_date + INTERVAL 22 HOUR
    FROM current_clients JOIN accounts a ON client = client_id
)
SELECT * EXCLUDE (run_at) FROM documents WHERE ends_at BETWEEN run_at AND run_at + INTERVAL 30 DAY
