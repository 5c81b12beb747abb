SELECT file_date, count(*) AS row_count, count(DISTINCT trans_id) AS distinct_ids,
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt,
       count(*) FILTER (trans_date < file_date - INTERVAL 2 HOUR) AS late_rows,
       count(*) FILTER (trans_date >= file_date + INTERVAL 22 HOUR) AS future_rows,
       count(*) FILTER (trans_date IS NULL) AS undated_rows,
       count(*) FILTER (trans_id IS NOT NULL AND file_date > first_sent) AS resent_rows
FROM (SELECT *, min(file_date) OVER (PARTITION BY trans_id) AS first_sent FROM card_transactions)
GROUP BY file_date
