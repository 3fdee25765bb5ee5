WITH long AS (
    SELECT coalesce(f.mrn, '') AS mrn, coalesce(f.csn, '') AS csn,
           coalesce(strftime(f.result_datetime, '%Y-%m-%d %H:%M:%S.%f'), '') AS result_datetime,
           coalesce(f.pivot_column, 'null') AS pivot_column, target_data_val,
           row_number() OVER (ORDER BY f.mrn, f.csn, f.result_datetime, target_exam_area,
                                       target_data_element, target_cui) AS line
    FROM ${named_findings} f
), header AS (
    SELECT list(pivot_column ORDER BY line) AS names
    FROM (SELECT pivot_column, min(line) AS line FROM long GROUP BY ALL)
), grid AS (
    SELECT mrn, csn, result_datetime, unnest(names) AS pivot_column,
           generate_subscripts(names, 1)::INT AS column_position
    FROM (SELECT DISTINCT mrn, csn, result_datetime, (SELECT names FROM header) AS names FROM long)
)
SELECT grid.*, coalesce(arg_max(target_data_val, line), '') AS cell_value
FROM grid LEFT JOIN long USING (mrn, csn, result_datetime, pivot_column)
GROUP BY ALL
