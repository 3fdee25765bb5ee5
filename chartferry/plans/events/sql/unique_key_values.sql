WITH cells AS (
    SELECT clinical_event_id, unnest(range(6)) AS place,
           unnest(['person_id', 'encntr_id', 'event_cd', 'event_title_text', 'result_val',
                   'result_status_cd']) AS column_name,
           unnest([person_id::VARCHAR, encntr_id::VARCHAR, event_cd::VARCHAR, event_title_text,
                   result_val, result_status_cd::VARCHAR]) AS cell_value
    FROM clinical_event
)
SELECT column_name, cell_value, min(clinical_event_id) AS first_row_id,
       row_number() OVER (ORDER BY min(clinical_event_id), min(place)) AS pair_no
FROM cells
GROUP BY column_name, cell_value
