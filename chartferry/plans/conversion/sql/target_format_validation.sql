WITH merged AS (
    SELECT mrn, csn, result_datetime, target_exam_area, target_data_element, target_cui,
           ${merged_value} AS merged_text, bool_or(target_format = '0 or 1') AS checked
    FROM (SELECT *, ${exam_value} AS v
          FROM ${current_extract}
          WHERE file_name = 'general.csv' AND form_datetime >= TIMESTAMP '2025-06-01')
    GROUP BY ALL
)
SELECT target_exam_area, target_data_element, target_cui, count(*) AS row_count,
       count(*) FILTER (checked) AS checked_count,
       count(*) FILTER (checked AND merged_text NOT IN ('0', '1')) AS invalid_count,
       min(merged_text) FILTER (checked AND merged_text NOT IN ('0', '1')) AS example_value
FROM merged
GROUP BY ALL
