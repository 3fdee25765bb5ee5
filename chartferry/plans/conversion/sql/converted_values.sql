-- One merged value per record and concept of the enclosing query's "valued".
SELECT mrn, csn, result_datetime, target_exam_area, target_data_element, target_cui,
       ${merged_value} AS target_data_val
FROM valued
GROUP BY ALL
