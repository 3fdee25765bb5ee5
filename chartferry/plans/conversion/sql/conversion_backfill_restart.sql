SELECT date_trunc('month', form_datetime)::DATE AS form_month, mrn, csn, result_datetime,
       target_exam_area, target_data_element, target_cui, ${merged_value} AS target_data_val
FROM (SELECT *, ${prescription_value} AS v FROM ${current_extract} WHERE file_name = 'general.csv')
WHERE form_datetime IS NOT NULL
GROUP BY ALL
