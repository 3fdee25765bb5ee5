WITH live AS ${current_events}
SELECT * FROM (
    SELECT DISTINCT clinical_event_id, event_id, parent_event_id, CASE
        WHEN parent_event_id NOT IN (SELECT event_id FROM clinical_event) THEN 'missing_parent'
        WHEN parent_event_id NOT IN (SELECT event_id FROM live) THEN 'parent_not_current'
        WHEN NOT EXISTS (SELECT 1 FROM live p WHERE p.event_id = c.parent_event_id
                         AND p.person_id IS NOT DISTINCT FROM c.person_id) THEN 'other_person'
        WHEN NOT EXISTS (SELECT 1 FROM live p WHERE p.event_id = c.parent_event_id
                         AND p.encntr_id IS NOT DISTINCT FROM c.encntr_id) THEN 'other_encounter'
        END AS issue
    FROM live c
    WHERE parent_event_id <> event_id
)
WHERE issue IS NOT NULL
