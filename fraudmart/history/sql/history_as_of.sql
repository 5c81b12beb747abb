SELECT as_of, terminal_id, terminal_type, terminal_city, terminal_address
FROM terminal_history,
     unnest(['2023-12-31 21:59:00', '2024-01-31 22:00:00', '2024-02-22 12:00:00']::TIMESTAMP[]) moments(as_of)
WHERE deleted_flg = 0 AND as_of BETWEEN effective_from AND effective_to
