WITH last_lines AS (
    SELECT file_name,
           struct_pack(source_form, source_section, event_cd, target_exam_area,
                       target_data_element) AS k,
           struct_pack(target_cui, target_format) AS v
    FROM ${concept_map_load}
    WHERE usable AND event_cd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name, k ORDER BY line_no DESC) = 1
), editions AS (
    SELECT k, any_value(v) FILTER (file_name = 'general.csv') AS held,
           any_value(v) FILTER (file_name = 'revised.csv') AS revised
    FROM last_lines
    WHERE file_name IN ('general.csv', 'revised.csv')
    GROUP BY k
)
SELECT unnest(k), unnest(coalesce(revised, held)),
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN revised IS NULL THEN 'retained'
            WHEN held IS DISTINCT FROM revised THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM editions
