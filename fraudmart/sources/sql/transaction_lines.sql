-- The data lines of the transaction files, parsed. Bytes that are no UTF-8 may be replaced differently here.
-- uses: routed_files
WITH files AS (
    SELECT file_path, file_date, regexp_split_to_array(decode(content, 'replace'), '\r?\n') AS lines
    FROM routed_files
    WHERE loadable AND feed = 'transactions'
), lines AS (
    SELECT file_path, file_date, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM files
), fields AS (
    SELECT *, string_split(line_text, ';') AS field FROM lines WHERE line_no > 1 AND line_text <> ''
)
SELECT file_path, file_date, line_no, line_text, field,
       CASE WHEN regexp_full_match(field[1], '[0-9]{1,18}') THEN field[1]::BIGINT END AS trans_id,
       CASE WHEN strftime(try_cast(field[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field[2]
                 AND length(field[2]) = 19 AND field[2] >= '0001'
            THEN field[2]::TIMESTAMP END AS trans_date,
       CASE WHEN regexp_full_match(field[3], '-?[0-9]{1,16}(,[0-9]{1,2})?')
            THEN replace(field[3], ',', '.')::DECIMAL(18, 2) END AS amt,
       nullif(field[4], '') AS card_num, nullif(field[5], '') AS oper_type,
       nullif(field[6], '') AS oper_result, nullif(field[7], '') AS terminal,
       CASE WHEN len(field) <> 7 THEN 'field_count'
            WHEN field[1] <> '' AND trans_id IS NULL THEN 'bad_id'
            WHEN field[2] <> '' AND trans_date IS NULL THEN 'bad_time'
            WHEN field[3] <> '' AND amt IS NULL THEN 'bad_amount' END AS reason
FROM fields
