WITH on_forms AS (
    SELECT DISTINCT form_name, section AS section_name, event_cd, true AS listed FROM ${form_fields}
), in_lines AS (
    SELECT DISTINCT source_form AS form_name, source_section AS section_name, event_cd,
           true AS mapped
    FROM ${general_map}
), charted AS (
    SELECT form_name, section_name, event_cd, count(*) AS uses
    FROM ${form_results_flatten}
    GROUP BY ALL
)
SELECT form_name, section_name, event_cd, listed IS NOT NULL AS in_catalog,
       mapped IS NOT NULL AS in_map, coalesce(uses, 0) AS result_count
FROM on_forms
FULL JOIN in_lines USING (form_name, section_name, event_cd)
FULL JOIN charted USING (form_name, section_name, event_cd)
WHERE form_name IS NOT NULL AND section_name IS NOT NULL AND event_cd IS NOT NULL
