-- uses: routed_files
SELECT file_path, feed, file_date, loadable,
       CASE WHEN loadable THEN dense_rank() OVER (PARTITION BY loadable ORDER BY file_date) END::INT AS batch_no,
       octet_length(content) AS size_bytes
FROM routed_files
