WITH claims AS (
    SELECT *, coalesce(assignment_end_dttm, 'infinity') AS till,
           row_number() OVER (ORDER BY assignment_start_dttm, care_position_name NULLS FIRST,
                                       assignment_end_dttm NULLS FIRST) AS turn
    FROM (SELECT DISTINCT * FROM personnel_assignment)
    WHERE till > assignment_start_dttm
)
SELECT claim.* EXCLUDE (till, turn),
       nullif(max(least(claim.till, earlier.till)), 'infinity') AS overlap_end
FROM claims claim JOIN claims earlier ON earlier.personnel_id = claim.personnel_id
WHERE earlier.turn < claim.turn AND earlier.till > claim.assignment_start_dttm
GROUP BY ALL
