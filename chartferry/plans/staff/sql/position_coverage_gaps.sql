-- A gap starts at the end of a claim that no other claim covers, and lasts until the next start.
WITH claims AS (
    SELECT care_position_name, assignment_start_dttm AS since,
           coalesce(assignment_end_dttm, 'infinity') AS till
    FROM personnel_assignment
    WHERE till > since
)
SELECT care_position_name, ended.till AS gap_start, min(later.since) AS gap_end
FROM claims ended JOIN claims later USING (care_position_name)
WHERE later.till > ended.till
GROUP BY ALL
HAVING gap_end > gap_start
