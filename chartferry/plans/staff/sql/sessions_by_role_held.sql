WITH owners AS (
    SELECT ccmp_id AS user_id, min(personnel_id) AS owner_id FROM ${voice_accounts} GROUP BY ALL
), attributed AS (
    SELECT user_id, create_dttm, role_name
    FROM ${sign_ins}
    LEFT JOIN owners USING (user_id)
    LEFT JOIN personnel_role ON personnel_id = owner_id AND rpt_extract_dttm <= create_dttm
    QUALIFY row_number() OVER (
        PARTITION BY session_id, user_id, create_dttm
        ORDER BY rpt_extract_dttm DESC, rpt_version DESC NULLS FIRST, role_name) = 1
)
SELECT date_trunc('month', create_dttm)::DATE AS session_month, role_name,
       count(*) AS session_count, count(DISTINCT user_id) AS account_count
FROM attributed
GROUP BY ALL
