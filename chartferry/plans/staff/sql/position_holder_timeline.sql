-- The state after every start and end, kept where it differs from the one before.
WITH claims AS (
    SELECT care_position_name, personnel_id, assignment_start_dttm AS since,
           coalesce(assignment_end_dttm, 'infinity') AS till
    FROM personnel_assignment
    WHERE care_position_name IS NOT NULL AND till > since
), moments AS (
    SELECT DISTINCT care_position_name, unnest([since, till]) AS held_from FROM claims
), states AS (
    SELECT m.care_position_name, held_from, count(DISTINCT personnel_id) AS holder_count,
           first(personnel_id ORDER BY since DESC, till DESC, personnel_id) AS personnel_id
    FROM moments m
    LEFT JOIN claims c
      ON c.care_position_name = m.care_position_name AND since <= held_from AND held_from < till
    GROUP BY ALL
), changes AS (
    FROM states
    QUALIFY (holder_count, personnel_id) IS DISTINCT FROM
        lag((holder_count, personnel_id)) OVER (PARTITION BY care_position_name ORDER BY held_from)
), periods AS (
    SELECT *, lead(held_from) OVER (PARTITION BY care_position_name ORDER BY held_from) AS till
    FROM changes
)
SELECT care_position_name, held_from, nullif(till, 'infinity') AS held_until, holder_count,
       personnel_id, name_full_formatted, extension
FROM periods LEFT JOIN ${staff_directory} USING (personnel_id)
WHERE holder_count > 0
