WITH charted AS (
    SELECT person_id, count(DISTINCT event_id) AS results
    FROM ${form_results_flatten}
    WHERE form_datetime >= TIMESTAMP '2024-07-01'
    GROUP BY ALL
), converted AS (
    SELECT person_id, count(DISTINCT event_id) AS results, max(result_datetime) AS last_converted
    FROM ${conversion_extract}
    GROUP BY ALL
)
SELECT DISTINCT pat_enc_csn_id, person_id, exp_admission_time,
       coalesce(charted.results, 0) AS charted_results,
       coalesce(converted.results, 0) AS converted_results, last_converted
FROM ${preadmit_worklist}
JOIN person USING (pat_id)
LEFT JOIN charted USING (person_id)
LEFT JOIN converted USING (person_id)
