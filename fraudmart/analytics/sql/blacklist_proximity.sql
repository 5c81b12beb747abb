-- No shortest way is longer than its ring is large, which ends the recursion.
-- uses: client_links, identity_rings, current_blacklist
WITH RECURSIVE walks AS (
    SELECT client_id, 0 AS hops, client_id AS nearest_source, ring_size
    FROM client_snapshots JOIN current_blacklist USING (passport_num) JOIN identity_rings USING (client_id)
    UNION
    SELECT other_id, hops + 1, nearest_source, ring_size
    FROM walks JOIN client_links USING (client_id)
    WHERE hops < ring_size
)
SELECT client_id, hops, nearest_source FROM walks
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, nearest_source) = 1
