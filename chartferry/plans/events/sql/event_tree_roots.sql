-- Walks down from every top; what is never reached lies in or under a loop.
WITH RECURSIVE links AS (
    SELECT event_id, first(parent_event_id ORDER BY clinical_event_id DESC) AS parent
    FROM clinical_event
    GROUP BY ALL
), descent (event_id, outcome, top_event_id, depth) AS (
    SELECT event_id, if(parent <> event_id, 'orphaned', 'rooted'), event_id, 0
    FROM links
    WHERE parent IS NULL OR parent = event_id OR parent NOT IN (SELECT event_id FROM links)
    UNION ALL
    SELECT child.event_id, outcome, top_event_id, depth + 1
    FROM descent
    JOIN links child ON child.parent = descent.event_id AND child.parent <> child.event_id
)
SELECT event_id, coalesce(outcome, 'cyclic') AS outcome, top_event_id, depth
FROM links LEFT JOIN descent USING (event_id)
