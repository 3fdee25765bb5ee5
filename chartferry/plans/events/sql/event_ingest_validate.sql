SELECT clinical_event_id,
       CASE WHEN p.person_id IS NULL THEN 'unknown_person'
            WHEN encntr_id IS NULL THEN 'no_encounter'
            WHEN event_cd IS NULL OR result_status_cd IS NULL THEN 'no_code'
            WHEN event_end_dt_tm IS NULL THEN 'no_time'
            WHEN (valid_until_dt_tm < valid_from_dt_tm) IS NOT FALSE THEN 'bad_validity'
            ELSE 'accepted' END AS outcome,
       date_trunc('month', event_end_dt_tm)::DATE AS event_month, count(*) AS deliveries
FROM clinical_event e LEFT JOIN person p ON p.person_id = e.person_id
GROUP BY ALL
