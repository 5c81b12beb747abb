-- uses: operations
SELECT * FROM operations WHERE file_date - trans_date::DATE BETWEEN 0 AND 3
