SELECT * EXCLUDE (file_name, line_no, load_status, usable, event_cd)
FROM ${concept_map_load}
WHERE file_name = 'general.csv' AND load_status = 'loaded'
UNION ALL BY NAME
SELECT '34567' AS source_event_code, '4563' AS target_cui
