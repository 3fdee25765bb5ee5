SELECT personnel_id, prsnl.*, delete_ind, r.* EXCLUDE (personnel_id), 1 AS current_rolenum
FROM prsnl
JOIN ${chart_usernames} USING (username)
JOIN personnel_role r USING (personnel_id)
QUALIFY row_number() OVER (
    PARTITION BY personnel_id
    ORDER BY rpt_version DESC NULLS FIRST, username, role_id, person_id, role_name, rpt_ssid,
             rpt_extract_dttm, rpt_last_processed_dttm) = 1
