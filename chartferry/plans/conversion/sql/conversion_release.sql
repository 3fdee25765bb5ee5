WITH doubtful AS (FROM ${identifier_audit} WHERE is_shared OR distinct_numbers > 1),
     misfiled AS (FROM ${event_tree_audit} WHERE issue IN ('other_person', 'other_encounter')),
     evidence AS (
    SELECT mrn, csn, 'value' AS kind FROM ${convert_forms_year}
    UNION ALL
    SELECT mrn, csn, 'conflict' FROM ${merge_conflicts} WHERE has_conflict
    UNION ALL
    SELECT mrn, csn, CASE
        WHEN person_id IN (SELECT entity_id FROM doubtful WHERE id_kind = 'mrn')
          OR encntr_id IN (SELECT entity_id FROM doubtful WHERE id_kind = 'csn') THEN 'ambiguous'
        WHEN event_id IN (SELECT event_id FROM misfiled) THEN 'misfiled' END
    FROM ${conversion_extract}
)
SELECT mrn, csn,
       CASE WHEN coalesce(mrn, '') = '' OR coalesce(csn, '') = '' THEN 'no_number'
            WHEN bool_or(kind = 'ambiguous') THEN 'ambiguous_identity'
            WHEN bool_or(kind = 'misfiled') THEN 'misfiled'
            WHEN bool_or(kind = 'conflict') THEN 'conflict' ELSE 'released' END AS outcome,
       count(*) FILTER (kind = 'value') AS value_count,
       if(outcome = 'released', value_count, 0) AS delivered_count
FROM evidence
GROUP BY mrn, csn
