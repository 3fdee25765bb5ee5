-- The chains of the enclosing query's "chart" with every map line and every pair of numbers.
SELECT r.*, m.file_name, m.target_exam_area, m.target_data_element, m.target_cui, m.target_format,
       mrn, csn, mrn_end, csn_end
FROM ${result_chains} r
JOIN ${concept_map_load} m
  ON m.usable AND m.event_cd = r.event_cd
 AND m.source_form = r.form_name AND m.source_section = r.section_name
JOIN ${patient_numbers} USING (person_id)
JOIN ${visit_numbers} USING (encntr_id)
WHERE NOT starts_with(name_last_key, 'SYSTEMTEST')
