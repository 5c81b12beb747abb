-- The row that counts for each terminal and day.
-- uses: terminal_rows
SELECT * FROM terminal_rows
WHERE terminal_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY terminal_id, snapshot_date ORDER BY terminal_type DESC, terminal_city DESC, terminal_address DESC) = 1
