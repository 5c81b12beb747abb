WITH marked AS (
    SELECT *, effective_from IS NOT NULL AND effective_to IS NOT NULL AND deleted_flg IS NOT NULL AS complete
    FROM terminal_history
    WHERE terminal_id <> ''
), ordered AS (
    SELECT *, lag(effective_to) OVER (PARTITION BY terminal_id, complete ORDER BY effective_from, effective_to)
              AS last_end
    FROM marked
)
SELECT terminal_id, count(*) AS versions, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete AND effective_to = TIMESTAMP '9999-12-31 23:59:59') AS open_versions,
       count(*) FILTER (complete AND effective_to < effective_from) AS inverted,
       count(*) FILTER (complete AND effective_from <= last_end) AS overlapping,
       count(*) FILTER (complete AND effective_from > last_end + INTERVAL 1 MINUTE) AS holes
FROM ordered
GROUP BY terminal_id
HAVING open_versions <> 1 OR incomplete > 0 OR inverted > 0 OR overlapping > 0 OR holes > 0
