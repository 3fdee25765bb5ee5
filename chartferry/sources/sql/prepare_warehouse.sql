SELECT 'clinical_event' AS output_name, 'parquet' AS format, count(*) AS row_count,
       16 AS column_count
FROM clinical_event
UNION ALL
SELECT 'person', 'parquet', count(*), 5 FROM person
UNION ALL
SELECT 'encntr_alias', 'parquet', count(*), 4 FROM encntr_alias
