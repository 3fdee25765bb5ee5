SELECT name_full_formatted, username, role_name, ccmp_id, extension, count(*) AS session_number
FROM ${staff_directory} JOIN connect_session ON user_id = ccmp_id
WHERE active_ind = 1 AND extension IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
