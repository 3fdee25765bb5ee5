WITH titles AS (
    SELECT event_id AS top_event_id,
           first(event_title_text ORDER BY clinical_event_id DESC) AS form_name
    FROM clinical_event
    GROUP BY ALL
)
SELECT form_name, event_title_text AS result_text, count(DISTINCT event_id) AS result_count,
       max(depth) AS max_depth
FROM ${current_events}
JOIN ${event_tree_roots} USING (event_id)
JOIN titles USING (top_event_id)
WHERE result_val IS NOT NULL AND outcome = 'rooted' AND depth > 2
GROUP BY ALL
