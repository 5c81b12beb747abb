"""Reference DuckDB SQL over the ``documents`` view that defines expected query results."""

LINES_DEDUPLICATED = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core FROM lines),
shared AS (SELECT core FROM trimmed WHERE core != '' GROUP BY core HAVING count(DISTINCT [source]) >= 5),
cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) FILTER (shared.core IS NULL) AS text,
        count(*) AS n_lines, count(shared.core) AS n_removed_lines
    FROM trimmed LEFT JOIN shared ON trimmed.core = shared.core
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN documents.text IS NOT NULL THEN coalesce(cleaned.text, '') END AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
