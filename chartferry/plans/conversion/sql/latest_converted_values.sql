SELECT mrn, target_exam_area, target_data_element, target_cui, csn, result_datetime,
       target_data_val, count(*) OVER concept AS value_count
FROM ${convert_forms_year}
WHERE mrn IS NOT NULL
WINDOW concept AS (PARTITION BY mrn, target_exam_area, target_data_element, target_cui)
QUALIFY row_number() OVER (concept ORDER BY result_datetime DESC NULLS LAST, csn) = 1
