-- uses: terminal_versions
WITH one_per_start AS (
    SELECT terminal_id, terminal_type, terminal_city, terminal_address, effective_from AS starts,
           coalesce(deleted_flg = 1, false)::INT AS deleted
    FROM terminal_versions
    WHERE terminal_id IS NOT NULL AND effective_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, effective_from
        ORDER BY terminal_type DESC, terminal_city DESC, terminal_address DESC, deleted DESC) = 1
), changes AS (
    SELECT *, struct_pack(terminal_type, terminal_city, terminal_address, deleted) AS state
    FROM one_per_start
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY terminal_id ORDER BY starts)
), followed AS (
    SELECT *, lead(starts) OVER (PARTITION BY terminal_id ORDER BY starts) AS next_start FROM changes
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address,
       strftime(starts, '%Y-%m-%d %H:%M:%S') AS effective_from,
       CASE WHEN next_start IS NULL THEN '9999-12-31 23:59:59'
            ELSE strftime(greatest(next_start - INTERVAL 1 MINUTE, starts), '%Y-%m-%d %H:%M:%S') END AS effective_to,
       deleted AS deleted_flg
FROM followed
