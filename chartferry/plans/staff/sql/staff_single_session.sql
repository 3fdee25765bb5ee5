SELECT name_full_formatted, count(*) AS session_number
FROM ${staff_directory} JOIN ${recent_session_rows} ON user_id = ccmp_id
WHERE session_id IS NOT NULL
GROUP BY ALL
HAVING session_number = 1
