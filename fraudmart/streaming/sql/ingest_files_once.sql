-- uses: routed_files, transaction_lines
SELECT file_path, file_date, count(line_no) - count(reason) AS loaded_rows, count(reason) AS rejected_lines,
       coalesce(sum(amt) FILTER (reason IS NULL), 0)::DECIMAL(28, 2) AS total_amt,
       'archive/' || regexp_replace(file_path, '^data/', '') || '.backup' AS archive_path
FROM routed_files LEFT JOIN transaction_lines USING (file_path, file_date)
WHERE loadable AND feed = 'transactions'
GROUP BY file_path, file_date
