-- uses: daily_clients
WITH attributes AS (
    SELECT client_id, snapshot_date,
           unnest(['last_name', 'first_name', 'patronymic', 'date_of_birth', 'passport_num', 'passport_valid_to',
                   'phone']) AS attribute_name,
           unnest([last_name, first_name, patronymic, date_of_birth::VARCHAR, passport_num,
                   passport_valid_to::VARCHAR, phone]) AS exact
    FROM daily_clients
), shown AS (
    SELECT *, if(attribute_name IN ('date_of_birth', 'passport_valid_to'), left(exact, 19), exact) AS text
    FROM attributes
)
SELECT client_id, snapshot_date, attribute_name, lag(snapshot_date) OVER by_day AS previous_date,
       lag(text) OVER by_day AS old_value, text AS new_value
FROM shown
WINDOW by_day AS (PARTITION BY client_id, attribute_name ORDER BY snapshot_date)
QUALIFY previous_date IS NOT NULL AND exact IS DISTINCT FROM lag(exact) OVER by_day
