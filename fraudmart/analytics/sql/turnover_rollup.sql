-- uses: operations, current_terminals
SELECT CASE grouping(event_day, city, oper_type)
           WHEN 0 THEN 'day_city_type' WHEN 1 THEN 'day_city' WHEN 3 THEN 'day' ELSE 'total' END AS group_level,
       event_day, city, oper_type, count(*) AS operations, count(*) FILTER (oper_result = 'REJECT') AS declines,
       coalesce(sum(amt) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS accepted_amt
FROM (SELECT *, trans_date::DATE AS event_day, terminal_city AS city
      FROM operations LEFT JOIN current_terminals ON terminal_id = terminal)
GROUP BY ROLLUP (event_day, city, oper_type)
HAVING count(*) > 0
