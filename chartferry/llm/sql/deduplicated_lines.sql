WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content != ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER following_lines AS last_line,
           [content, lead(content) OVER following_lines, lead(content, 2) OVER following_lines] AS run
    FROM filled
    WINDOW following_lines AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
), marked AS (
    SELECT *, EXISTS (
        FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line
    ) AS removed
    FROM lines
)
SELECT d.doc_id,
       CASE WHEN d.text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')
       END AS text,
       count(line) AS n_lines, count(*) FILTER (removed) AS n_removed_lines
FROM documents d LEFT JOIN marked USING (doc_id)
GROUP BY d.doc_id, d.text
