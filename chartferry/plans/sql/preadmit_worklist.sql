SELECT * EXCLUDE (coverage_line, coverage_id)
FROM ${preadmit_with_uninsured}
WHERE coverage_line IS NOT NULL
