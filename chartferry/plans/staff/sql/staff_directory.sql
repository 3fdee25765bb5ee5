SELECT personnel_id, person_id, name_full_formatted, username, active_ind, active_status_dt_tm,
       delete_ind, ccmp_id, extension, role_id, role_name, r.rpt_version
FROM prsnl
JOIN ${chart_usernames} USING (username)
JOIN personnel_role r USING (personnel_id)
LEFT JOIN ${voice_accounts} USING (personnel_id)
QUALIFY row_number() OVER (
    PARTITION BY personnel_id
    ORDER BY r.rpt_version DESC NULLS FIRST, username, ccmp_id, role_id, person_id, extension,
             role_name) = 1
