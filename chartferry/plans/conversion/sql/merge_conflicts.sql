SELECT mrn, csn, result_datetime, target_exam_area, target_data_element, target_cui,
       count(*) AS source_rows, count(DISTINCT event_id) AS source_events,
       max(answers) > 1 AS has_conflict
FROM (
    SELECT *, count(DISTINCT result_val) OVER (
        PARTITION BY mrn, csn, result_datetime, target_exam_area, target_data_element, target_cui,
                     event_cd) AS answers
    FROM ${conversion_extract}
)
GROUP BY ALL
HAVING has_conflict OR source_rows > source_events
