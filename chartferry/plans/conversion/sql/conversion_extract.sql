SELECT mrn, csn, target_exam_area, target_data_element, target_cui, target_format, person_id,
       encntr_id, form_name, section_name, event_id, result_datetime, result_text, event_cd,
       result_val
FROM ${current_extract}
WHERE file_name = 'general.csv' AND form_datetime >= TIMESTAMP '2024-07-01'
