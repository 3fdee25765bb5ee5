WITH RECURSIVE kept AS (
    FROM ${current_events}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY clinical_event_id DESC) = 1
), walk AS (
    SELECT event_id, [event_id] AS path FROM kept WHERE coalesce(parent_event_id, event_id) = event_id
    UNION ALL
    SELECT kept.event_id, list_append(path, kept.event_id)
    FROM walk JOIN kept ON parent_event_id = walk.event_id AND kept.event_id != walk.event_id
), outlines AS (
    SELECT path[1] AS form_event_id, count(*) AS event_count,
           string_agg(concat(repeat('  ', len(path) - 1), event_title_text, ': ' || result_val),
                      chr(10) ORDER BY path) AS document
    FROM walk JOIN kept USING (event_id)
    GROUP BY ALL
)
SELECT form_event_id, person_id, encntr_id, event_title_text AS form_name,
       event_end_dt_tm AS form_datetime,
       (SELECT min(n.mrn) FROM ${patient_numbers} n
        WHERE n.person_id = kept.person_id AND mrn_end > TIMESTAMP '2025-07-01') AS mrn,
       (SELECT min(n.csn) FROM ${visit_numbers} n
        WHERE n.encntr_id = kept.encntr_id AND csn_end > TIMESTAMP '2025-07-01') AS csn,
       event_count, document
FROM outlines JOIN kept ON event_id = form_event_id
