SELECT DISTINCT name_full_formatted, 0::BIGINT AS session_number
FROM ${staff_directory}
WHERE ccmp_id IN (SELECT user_id FROM ${recent_session_rows} WHERE session_id IS NULL)
