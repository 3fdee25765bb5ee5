WITH valued AS (
    SELECT *, ${prescription_value} AS v
    FROM ${current_extract}
    WHERE file_name = 'optical_rx.csv' AND form_datetime >= TIMESTAMP '2025-06-01'
)
SELECT * FROM ${converted_values}
