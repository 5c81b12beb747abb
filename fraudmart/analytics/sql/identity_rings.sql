-- uses: client_links
WITH RECURSIVE reached AS (
    SELECT client_id AS origin, client_id FROM client_snapshots WHERE client_id <> ''
    UNION
    SELECT origin, other_id FROM reached JOIN client_links USING (client_id)
)
SELECT origin AS client_id, min(reached.client_id) AS ring_id, count(*) AS ring_size FROM reached GROUP BY origin
