-- Active beds, each with the list of its open attribute ids.
SELECT location_id, institution_display AS organization, building_display AS building,
       floor_display AS floor_level, unit_display AS nurse_unit, room_display AS room,
       bed_display AS bed, coalesce(len(attribute_links), 0) AS links,
       coalesce([l.reference_attribute_id FOR l IN attribute_links IF l.end_dttm IS NULL], [])
           AS open_ids
FROM care_location
WHERE location_type = 'Bed' AND active_ind = 1 AND NOT delete_ind
