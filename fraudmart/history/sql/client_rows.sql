SELECT nullif(client_id, '') AS client_id, nullif(last_name, '') AS last_name, nullif(first_name, '') AS first_name,
       nullif(patronymic, '') AS patronymic, date_of_birth, nullif(passport_num, '') AS passport_num,
       passport_valid_to, nullif(phone, '') AS phone, create_dt, snapshot_date
FROM client_snapshots
