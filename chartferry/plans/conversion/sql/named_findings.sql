-- Ten days of merged findings, each with its concept and the name of its wide column.
WITH valued AS (
    SELECT *, result_val AS v
    FROM ${current_extract}
    WHERE file_name = 'slit_fundus.csv' AND form_datetime >= TIMESTAMP '2025-06-21'
)
SELECT *, format('{}_{}_{}', regexp_replace(target_exam_area, '[ /]', '_', 'g'),
                 replace(target_data_element, ' ', '_'),
                 replace(target_cui, '#', '_')) AS pivot_column
FROM ${converted_values}
