WITH earlier AS ${convert_forms_year}, later AS (
    WITH valued AS (
        SELECT *, ${prescription_value} AS v
        FROM ${current_extract}
        WHERE file_name = 'revised.csv' AND form_datetime >= TIMESTAMP '2024-07-01'
    )
    SELECT * FROM ${converted_values}
)
SELECT target_exam_area, target_data_element, target_cui,
       count(*) FILTER (change_type = 'inserted') AS added,
       count(*) FILTER (change_type = 'deleted') AS removed,
       count(*) FILTER (change_type = 'updated') AS changed,
       count(*) FILTER (change_type = 'unchanged') AS unchanged
FROM ${value_changes}
GROUP BY ALL
