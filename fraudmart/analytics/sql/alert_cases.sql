-- uses: fraud_report
WITH marked AS (
    SELECT *, coalesce(event_dt - lag(event_dt) OVER (PARTITION BY passport ORDER BY event_dt) >= INTERVAL 1 HOUR, true)
              AS opens
    FROM fraud_report
    WHERE passport IS NOT NULL AND event_dt IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY passport ORDER BY event_dt) AS case_no FROM marked
)
SELECT passport, min(event_dt) AS opened_at, max(event_dt) AS closed_at, count(*) AS alerts,
       count(DISTINCT trans_id) AS transaction_count,
       array_to_string(list_sort(list(DISTINCT rule_id)), ',') AS rule_ids
FROM numbered
GROUP BY passport, case_no
