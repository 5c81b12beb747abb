-- DuckDB counts edits in bytes, so one edit of a code point is spelt out here.
-- uses: current_clients
WITH people AS (
    SELECT client_id, passport_num, date_of_birth,
           replace(lower(concat(last_name, first_name, patronymic)), ' ', '') AS name
    FROM current_clients
    WHERE last_name IS NOT NULL
), struck AS (
    SELECT *, [left(name, place) || substr(name, place + 2) FOR place IN range(length(name))] AS shorter FROM people
)
SELECT a.client_id AS client_a, b.client_id AS client_b, (a.name <> b.name)::INT AS name_distance,
       coalesce(a.passport_num = b.passport_num, false) AS same_passport
FROM struck a JOIN struck b ON a.date_of_birth = b.date_of_birth AND a.client_id < b.client_id
WHERE a.name = b.name OR list_contains(a.shorter, b.name) OR list_contains(b.shorter, a.name)
   OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shorter, b.shorter)])
