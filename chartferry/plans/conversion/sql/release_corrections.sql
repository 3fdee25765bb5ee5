WITH doubtful AS (FROM ${identifier_audit} WHERE is_shared OR distinct_numbers > 1),
     misfiled AS (FROM ${event_tree_audit} WHERE issue IN ('other_person', 'other_encounter')),
     extracted AS (
    SELECT *, ${prescription_value} AS v
    FROM ${current_extract}
    WHERE form_datetime >= TIMESTAMP '2024-07-01' AND mrn != '' AND csn != ''
), held AS (
    SELECT file_name, mrn, csn
    FROM extracted
    GROUP BY file_name, mrn, csn, result_datetime, target_exam_area, target_data_element,
             target_cui, event_cd
    HAVING count(DISTINCT result_val) > 1
    UNION
    SELECT file_name, mrn, csn
    FROM extracted
    WHERE person_id IN (SELECT entity_id FROM doubtful WHERE id_kind = 'mrn')
       OR encntr_id IN (SELECT entity_id FROM doubtful WHERE id_kind = 'csn')
       OR event_id IN (SELECT event_id FROM misfiled)
), sound AS (FROM extracted ANTI JOIN held USING (file_name, mrn, csn)
), earlier AS (
    WITH valued AS (FROM sound WHERE file_name = 'general.csv') SELECT * FROM ${converted_values}
), later AS (
    WITH valued AS (FROM sound WHERE file_name = 'revised.csv') SELECT * FROM ${converted_values}
), differing AS (
    SELECT *, false AS is_new FROM (FROM earlier EXCEPT FROM later)
    UNION ALL
    SELECT *, true FROM (FROM later EXCEPT FROM earlier)
)
SELECT mrn, csn, result_datetime, target_exam_area, target_data_element, target_cui,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'deleted' END AS change_type,
       min(target_data_val) FILTER (NOT is_new) AS delivered_val,
       min(target_data_val) FILTER (is_new) AS target_data_val
FROM differing
GROUP BY ALL
