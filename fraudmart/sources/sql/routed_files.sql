-- Landed files with the feed and date that their name gives.
WITH named AS (
    SELECT *, regexp_extract(file_path, '[^/]*$') AS name FROM landing_files
), dated AS (
    SELECT *, try_strptime(regexp_extract(name, '[0-9]{8}'), '%d%m%Y')::DATE AS named_date FROM named
)
SELECT file_path, landed_at, content,
       nullif(regexp_extract(name, '^(transactions|terminals|passport_blacklist)'), '') AS feed,
       CASE WHEN named_date >= DATE '0001-01-01' THEN named_date END AS file_date,
       file_date IS NOT NULL AND regexp_full_match(
           name, 'transactions_[0-9]{8}\.txt|(terminals|passport_blacklist)_[0-9]{8}\.xlsx') AS loadable
FROM dated
