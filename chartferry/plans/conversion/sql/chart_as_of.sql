WITH in_force AS (
    SELECT * FROM clinical_event
    WHERE valid_from_dt_tm <= TIMESTAMP '2025-06-15' AND valid_until_dt_tm > TIMESTAMP '2025-06-15'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY clinical_event_id DESC) = 1
), chart AS (
    SELECT * FROM in_force WHERE result_status_cd IN (25, 34, 35)
)
SELECT * FROM ${result_chains}
