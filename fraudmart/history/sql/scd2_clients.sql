-- uses: daily_clients
WITH days AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM client_snapshots)
), states AS (
    SELECT client_id, snapshot_date, next_date,
           struct_pack(last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone)
               AS state
    FROM daily_clients JOIN days USING (snapshot_date)
), changes AS (
    SELECT coalesce(today.client_id, earlier.client_id) AS client_id, coalesce(today.state, earlier.state) AS state,
           coalesce(today.snapshot_date, earlier.next_date) + INTERVAL 22 HOUR AS run_at,
           (today.client_id IS NULL)::INT AS deleted_flg
    FROM states today
    FULL JOIN states earlier ON today.client_id = earlier.client_id AND today.snapshot_date = earlier.next_date
    WHERE run_at IS NOT NULL AND today.state IS DISTINCT FROM earlier.state
)
SELECT client_id, state.*, run_at::VARCHAR AS effective_from,
       coalesce((lead(run_at) OVER (PARTITION BY client_id ORDER BY run_at) - INTERVAL 1 MINUTE)::VARCHAR,
                '9999-12-31 23:59:59') AS effective_to,
       deleted_flg
FROM changes
