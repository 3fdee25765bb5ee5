SELECT organization, building, floor_level, nurse_unit, room, bed,
       coalesce(string_agg(attribute_name, ', ' ORDER BY attribute_name), '') AS location_attributes
FROM ${beds_in_service} LEFT JOIN ${open_bed_attributes} USING (location_id)
WHERE floor_level = '1st Floor' AND (links = 0 OR len(open_ids) > 0)
GROUP BY ALL
