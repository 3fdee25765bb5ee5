SELECT * FROM personnel_role
QUALIFY row_number() OVER (
    PARTITION BY personnel_id
    ORDER BY rpt_version DESC NULLS FIRST, role_id, role_name, rpt_ssid, rpt_extract_dttm,
             rpt_last_processed_dttm) = 1
