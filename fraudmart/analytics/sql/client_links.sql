WITH held AS (
    SELECT client_id, 'passport' AS kind, passport_num AS identifier FROM client_snapshots
    UNION SELECT client_id, 'phone', phone FROM client_snapshots WHERE phone <> '+0 000 000 0000'
)
SELECT DISTINCT a.client_id, b.client_id AS other_id
FROM held a JOIN held b USING (kind, identifier)
WHERE identifier <> '' AND a.client_id <> '' AND b.client_id <> '' AND a.client_id <> b.client_id
