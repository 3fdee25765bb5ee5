WITH lines AS (
    SELECT *, (target_exam_area, target_data_element, target_cui) AS concept,
           format('{}_{}_{}', regexp_replace(target_exam_area, '[ /]', '_', 'g'),
                  replace(target_data_element, ' ', '_'), replace(target_cui, '#', '_')) AS name
    FROM ${concept_map_load}
    WHERE usable
)
SELECT file_name, line_no, event_cd IS NULL AS bad_code,
       row_number() OVER (PARTITION BY file_name, source_form, source_section, event_cd, concept
                          ORDER BY line_no) > 1 AS duplicate_line,
       EXISTS (SELECT 1 FROM lines o
               WHERE o.file_name = l.file_name AND o.name = l.name AND o.concept <> l.concept
       ) AS name_clash,
       (SELECT count(*) FROM ${form_results_flatten} r
        WHERE r.event_cd = l.event_cd AND form_name = source_form AND section_name = source_section
       ) AS matched_results
FROM lines l
