SELECT username, account.*, care_position_name, assignment_start_dttm, assignment_end_dttm
FROM prsnl
JOIN ${chart_usernames} USING (username)
JOIN ${voice_accounts} account USING (personnel_id)
JOIN personnel_assignment USING (personnel_id)
QUALIFY row_number() OVER (
    PARTITION BY username
    ORDER BY assignment_start_dttm DESC NULLS FIRST, assignment_end_dttm DESC NULLS FIRST,
             personnel_id, ccmp_id, extension, directory_entry_id, rpt_ssid, rpt_extract_dttm,
             rpt_last_processed_dttm, rpt_version, care_position_name) <= 100
