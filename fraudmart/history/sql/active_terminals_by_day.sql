-- uses: terminal_versions
SELECT as_of_day, terminal_city, count(DISTINCT terminal_id) AS terminal_count
FROM (SELECT DISTINCT effective_from::DATE AS as_of_day FROM terminal_history)
JOIN terminal_versions ON as_of_day + INTERVAL 86399 SECOND BETWEEN effective_from AND effective_to
WHERE terminal_id IS NOT NULL AND deleted_flg = 0
GROUP BY as_of_day, terminal_city
