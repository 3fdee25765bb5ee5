SELECT 'convert_exam' AS conversion, * FROM ${convert_exam}
UNION ALL
SELECT 'convert_optical_rx', * FROM ${convert_optical_rx}
UNION ALL
SELECT 'convert_forms_year', * FROM ${convert_forms_year}
