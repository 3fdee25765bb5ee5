WITH results AS ${form_results_flatten}, titles AS (
    SELECT event_cd, first(result_text ORDER BY uses DESC, result_text) AS event_name
    FROM (SELECT event_cd, result_text, count(*) AS uses FROM results GROUP BY ALL)
    WHERE result_text IS NOT NULL
    GROUP BY ALL
), codes AS (
    SELECT event_cd, count(*) AS usage_count, count(DISTINCT person_id) AS patients
    FROM results
    GROUP BY ALL
)
SELECT c.event_cd, event_name, usage_count,
       100 * usage_count / (SELECT count(*) FROM results) AS usage_percent, patients,
       EXISTS (SELECT 1 FROM ${general_map} m WHERE m.event_cd = c.event_cd) AS in_scope
FROM codes c LEFT JOIN titles t ON t.event_cd IS NOT DISTINCT FROM c.event_cd
