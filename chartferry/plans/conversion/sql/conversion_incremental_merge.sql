WITH earlier AS (
    WITH chart AS (
        SELECT * FROM clinical_event
        WHERE result_status_cd IN (25, 34, 35) AND valid_until_dt_tm > TIMESTAMP '2025-06-24'
          AND ods_update_dt_tm < TIMESTAMP '2025-06-24'
    ), valued AS (
        SELECT *, ${prescription_value} AS v
        FROM ${mapped_results}
        WHERE file_name = 'general.csv' AND form_datetime >= TIMESTAMP '2024-07-01'
          AND mrn_end > TIMESTAMP '2025-06-24' AND csn_end > TIMESTAMP '2025-06-24'
    )
    SELECT * FROM ${converted_values}
), later AS ${convert_forms_year}
SELECT * FROM ${value_changes}
