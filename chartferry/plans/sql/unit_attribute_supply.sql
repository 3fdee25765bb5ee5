SELECT organization, building, floor_level, nurse_unit, attribute_name,
       count(DISTINCT location_id) AS bed_count,
       count(DISTINCT location_id) / any_value(unit_beds) AS bed_share
FROM (SELECT *, count(*) OVER (PARTITION BY organization, building, floor_level, nurse_unit)
                    AS unit_beds
      FROM ${beds_in_service})
JOIN ${open_bed_attributes} USING (location_id)
GROUP BY ALL
