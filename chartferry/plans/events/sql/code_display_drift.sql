WITH titles AS (
    SELECT event_cd, event_title_text, count(DISTINCT clinical_event_id) AS row_count
    FROM clinical_event
    GROUP BY ALL
), labelled AS (
    SELECT *, (SELECT min(display) FROM site_reference
               WHERE source_table = 'code_value' AND code = titles.event_cd) AS code_display
    FROM titles
)
SELECT event_cd, event_title_text, code_display,
       CASE WHEN code_display IS NULL THEN 'no_label'
            WHEN event_title_text IS NULL THEN 'no_title'
            WHEN event_title_text = code_display THEN 'same'
            WHEN list_unique([
                translate(trim(t, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                FOR t IN [event_title_text, code_display]]) = 1 THEN 'spelling'
            ELSE 'different' END AS verdict,
       row_count
FROM labelled
