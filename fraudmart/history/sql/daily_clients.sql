-- The row that counts for each client and day.
-- uses: client_rows
SELECT * FROM client_rows
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id, snapshot_date
    ORDER BY last_name DESC, first_name DESC, patronymic DESC, date_of_birth DESC, passport_num DESC,
             passport_valid_to DESC, phone DESC, create_dt DESC) = 1
