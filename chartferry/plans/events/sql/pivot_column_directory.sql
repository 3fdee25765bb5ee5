WITH cells AS (
    SELECT event_title_text AS pivot_column, min(clinical_event_id) AS first_id,
           arg_max(result_val, clinical_event_id) AS cell_value
    FROM clinical_event
    WHERE result_val IS NOT NULL AND event_title_text IS NOT NULL
    GROUP BY person_id, encntr_id, event_title_text
)
SELECT pivot_column, row_number() OVER (ORDER BY min(first_id)) AS column_position,
       (column_position - 1) // 10000 + 1 AS table_no,
       count(*) AS cell_count, sum(strlen(cell_value))::BIGINT AS byte_count
FROM cells
GROUP BY pivot_column
