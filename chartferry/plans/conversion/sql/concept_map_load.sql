-- Every map line after the header, split into its nine fields.
WITH patterns AS (
    SELECT '(?s)("(?:[^"]|"")*"|(?:[^",\\]|\\.)(?:[^,\\]|\\.)*|),' AS field
), split AS (
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line_text || ',', '(?:' || field || '){9}') THEN [
               CASE WHEN raw IN ('', 'NULL', 'null', '\N', '"NULL"', '"null"', '"\N"') THEN NULL
                    WHEN raw[1] = '"' THEN replace(raw[2:-2], '""', '"')
                    ELSE regexp_replace(raw, '(?s)\\(.)', '\1', 'g') END
               FOR raw IN regexp_extract_all(line_text || ',', field, 1)
           ] END AS fields
    FROM concept_map_line, patterns
    WHERE line_no <> 1
), checked AS (
    SELECT file_name, line_no,
           CASE WHEN fields IS NULL THEN 'malformed'
                WHEN list_bool_or([length(fields[i]) > [40, 40, 60, 40, 40, 40, 40, 40, 80][i]
                                   FOR i IN range(1, 10)]) THEN 'too_long'
                ELSE 'loaded' END AS load_status,
           CASE WHEN load_status = 'loaded' THEN fields END AS f
    FROM split
)
SELECT file_name, line_no, load_status,
       f[1] AS source_form, f[2] AS source_section, f[3] AS source_event_display,
       f[4] AS source_event_code, f[5] AS target_exam_area, f[6] AS target_data_element,
       f[7] AS target_cui, f[8] AS target_format, f[9] AS map_comment,
       f[4] IS NOT NULL AND f[6] IS NOT NULL AS usable,
       CASE WHEN regexp_full_match(f[4], ' *[0-9]{1,18}(\.0+)? *')
            THEN regexp_extract(f[4], '[0-9]+')::BIGINT END AS event_cd
FROM checked
