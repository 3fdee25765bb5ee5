WITH valued AS (
    SELECT *, ${exam_value} AS v
    FROM ${current_extract}
    WHERE file_name = 'general.csv' AND form_datetime >= TIMESTAMP '2025-06-01'
)
SELECT * FROM ${converted_values}
