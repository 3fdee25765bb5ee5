WITH due AS ${due_admissions}, listed AS (
    SELECT *, unnest(valid_coverages) AS c FROM due
    UNION ALL
    SELECT *, NULL FROM due WHERE coalesce(len(coverages), 0) = 0
)
SELECT pat_mrn_id, listed.* EXCLUDE (coverages, valid_coverages, c),
       c.line AS coverage_line, c.coverage_id
FROM listed JOIN person USING (pat_id)
