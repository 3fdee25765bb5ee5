WITH cells AS MATERIALIZED ${conversion_wide_export}
SELECT 'long' AS output_name, 'csv' AS format, count(*) AS row_count, 5 AS column_count
FROM ${convert_exam_prepivot}
UNION ALL
SELECT 'wide-1', 'csv', count(DISTINCT (mrn, csn, result_datetime)),
       3 + count(DISTINCT pivot_column)::INT
FROM cells
UNION ALL
SELECT 'columns', 'csv', count(DISTINCT pivot_column), 4 FROM cells
