SELECT person_id, encntr_id, verified_dt_tm, min(clinical_event_id) AS first_row_id,
       row_number() OVER (ORDER BY min(clinical_event_id)) AS group_no
FROM clinical_event
GROUP BY person_id, encntr_id, verified_dt_tm
