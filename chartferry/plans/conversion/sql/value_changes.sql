-- The converted tables "earlier" and "later" of the enclosing query, side by side.
SELECT *, CASE WHEN previous_val IS NULL THEN 'inserted'
               WHEN target_data_val IS NULL THEN 'deleted'
               WHEN target_data_val <> previous_val THEN 'updated'
               ELSE 'unchanged' END AS change_type
FROM (
    SELECT mrn, csn, result_datetime, target_exam_area, target_data_element, target_cui,
           max(target_data_val) AS target_data_val, max(previous_val) AS previous_val
    FROM (SELECT * FROM later UNION ALL BY NAME
          SELECT * RENAME (target_data_val AS previous_val) FROM earlier)
    GROUP BY ALL
)
