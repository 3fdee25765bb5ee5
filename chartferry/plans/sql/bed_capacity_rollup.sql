SELECT (4 - grouping(organization) - grouping(building) - grouping(floor_level)
          - grouping(nurse_unit))::INT AS depth,
       organization, building, floor_level, nurse_unit,
       count(*) AS bed_count, count(*) FILTER (len(open_ids) > 0) AS equipped_count
FROM ${beds_in_service}
GROUP BY ROLLUP (organization, building, floor_level, nurse_unit)
