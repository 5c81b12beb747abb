-- uses: operations
SELECT kind, key_value, count(*) AS count_estimate, sum(count(*)) OVER (PARTITION BY kind)::BIGINT AS total_rows
FROM (SELECT unnest(['card', 'terminal']) AS kind, unnest([card_key, terminal]) AS key_value FROM operations)
WHERE key_value IS NOT NULL
GROUP BY kind, key_value
QUALIFY count_estimate >= 0.0005 * total_rows
