WITH results AS (
    SELECT *, event_title_text AS pivot_column FROM clinical_event
    WHERE result_val IS NOT NULL AND event_title_text IS NOT NULL
), header AS (
    SELECT pivot_column,
           (row_number() OVER (ORDER BY min(clinical_event_id)))::INT AS column_position
    FROM results
    GROUP BY pivot_column
)
SELECT person_id, encntr_id, pivot_column, column_position,
       arg_max(result_val, clinical_event_id) AS cell_value
FROM results JOIN header USING (pivot_column)
GROUP BY ALL
HAVING cell_value <> ''
