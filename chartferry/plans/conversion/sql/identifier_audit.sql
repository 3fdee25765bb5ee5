WITH live AS (
    SELECT 'mrn' AS id_kind, person_id AS entity_id, mrn AS number
    FROM ${patient_numbers} WHERE mrn_end > TIMESTAMP '2025-07-01'
    UNION ALL
    SELECT 'csn', encntr_id, csn FROM ${visit_numbers} WHERE csn_end > TIMESTAMP '2025-07-01'
), entries AS (
    SELECT *, number IS NOT NULL
              AND count(DISTINCT entity_id) OVER (PARTITION BY id_kind, number) > 1 AS shared
    FROM live
), charted AS (
    SELECT 'mrn' AS id_kind, person_id AS entity_id FROM clinical_event
    UNION
    SELECT 'csn', encntr_id FROM clinical_event
)
SELECT id_kind, entity_id, count(shared) AS live_entries,
       count(DISTINCT number) AS distinct_numbers,
       coalesce(bool_or(shared), false) AS is_shared
FROM charted LEFT JOIN entries USING (id_kind, entity_id)
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING NOT (live_entries = 1 AND distinct_numbers = 1 AND NOT is_shared)
