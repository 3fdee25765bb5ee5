-- The extract as of today, for every map file and with no look-back.
WITH chart AS ${current_events}
SELECT * FROM ${mapped_results}
WHERE mrn_end > TIMESTAMP '2025-07-01' AND csn_end > TIMESTAMP '2025-07-01'
