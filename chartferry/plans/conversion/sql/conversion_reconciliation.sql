WITH counted AS (
    SELECT form_name, p.person_id IS NOT NULL AS known, name_last_key,
           (SELECT count(*) FROM ${general_map} m
            WHERE m.event_cd = r.event_cd
              AND source_form = form_name AND source_section = section_name
           ) AS lines,
           (SELECT count(*) FROM ${patient_numbers} n
            WHERE n.person_id = r.person_id AND mrn_end > TIMESTAMP '2025-07-01') AS mrns,
           (SELECT count(*) FROM ${visit_numbers} n
            WHERE n.encntr_id = r.encntr_id AND csn_end > TIMESTAMP '2025-07-01') AS csns
    FROM ${form_results_flatten} r LEFT JOIN person p ON p.person_id = r.person_id
    WHERE form_datetime >= TIMESTAMP '2024-07-01'
), judged AS (
    SELECT *, CASE WHEN lines = 0 THEN 'unmapped'
                   WHEN NOT known THEN 'no_person'
                   WHEN starts_with(name_last_key, 'SYSTEMTEST') IS NOT FALSE THEN 'test_patient'
                   WHEN mrns = 0 THEN 'no_mrn'
                   WHEN csns = 0 THEN 'no_csn'
                   ELSE 'converted' END AS outcome
    FROM counted
)
SELECT form_name, outcome, count(*) AS result_count,
       sum(if(outcome = 'converted', lines * mrns * csns, 0))::BIGINT AS extract_rows
FROM judged
GROUP BY ALL
