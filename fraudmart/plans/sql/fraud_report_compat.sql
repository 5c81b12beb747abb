-- The two event types are the texts that readers of the legacy report expect.
-- uses: operations, card_owners, scan_clients_table, current_blacklist
WITH hits AS (
    SELECT *, unnest([
        CASE WHEN passport_valid_to < trans_date OR passport_num IN (SELECT passport_num FROM current_blacklist)
             THEN '1.Совершение операции при просроченном или заблокированном паспорте.' END,
        CASE WHEN valid_to < trans_date
             THEN '2.Совершение операции при недействующем договоре.' END]) AS event_type
    FROM operations JOIN card_owners USING (card_key) JOIN scan_clients_table USING (client_id)
)
SELECT strftime(trans_date, '%Y-%m-%d %H:%M:%S') AS event_dt, passport_num AS passport,
       coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' ' || coalesce(patronymic, '') AS fio,
       phone, event_type, (SELECT strftime(max(file_date), '%d-%m-%Y 22:00:00') FROM card_transactions) AS report_dt
FROM hits
WHERE event_type IS NOT NULL
