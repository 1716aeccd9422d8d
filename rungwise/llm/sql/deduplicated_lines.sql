WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM lines WHERE trimmed != ''
), triples AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER in_order AS last_line,
        concat_ws(chr(10), trimmed, lead(trimmed) OVER in_order, lead(trimmed, 2) OVER in_order) AS content
    FROM filled WINDOW in_order AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM triples WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_removed FROM later
), judged AS (
    SELECT *, lag(is_removed) OVER (PARTITION BY doc_id ORDER BY number) AS follows_removed
    FROM lines LEFT JOIN covered USING (doc_id, number)
), rebuilt AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL) AS remaining,
        count(*) AS n_lines, count(is_removed) AS n_removed_lines,
        count(*) FILTER (is_removed AND follows_removed IS NULL) AS n_removed_spans
    FROM judged GROUP BY doc_id
)
SELECT doc_id, if(n_removed_lines = 0, text, coalesce(remaining, '')) AS text,
    if(documents.text != '', n_lines, 0) AS n_lines, n_removed_lines, n_removed_spans
FROM documents JOIN rebuilt USING (doc_id)
