WITH lines AS ${general_map}, dropped AS (
    SELECT form_name, section_name, event_cd, count(*) AS result_count,
           count(DISTINCT person_id) AS patients, max(result_datetime) AS last_result
    FROM ${form_results_flatten} r
    WHERE form_datetime >= TIMESTAMP '2024-07-01' AND NOT EXISTS (
        SELECT 1 FROM lines m
        WHERE m.event_cd = r.event_cd AND source_form = form_name AND source_section = section_name)
    GROUP BY ALL
)
SELECT form_name, section_name, event_cd,
       CASE WHEN event_cd IN (SELECT event_cd FROM lines WHERE source_form = form_name)
            THEN 'other_section'
            WHEN event_cd IN (SELECT event_cd FROM lines) THEN 'other_form'
            ELSE 'unknown_code' END AS reason,
       result_count, patients, last_result
FROM dropped
