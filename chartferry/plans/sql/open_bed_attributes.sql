-- One row per open link of a bed and name of its attribute.
SELECT location_id, display AS attribute_name
FROM (SELECT location_id, unnest(open_ids) AS code FROM ${beds_in_service})
JOIN site_reference USING (code)
WHERE source_table = 'reference_attribute' AND display IS NOT NULL
