SELECT * FROM clinical_event
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY valid_from_dt_tm DESC NULLS LAST, clinical_event_id DESC) = 1
