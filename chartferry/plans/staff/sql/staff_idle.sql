SELECT DISTINCT name_full_formatted, 0::BIGINT AS session_number
FROM ${staff_directory}
WHERE NOT EXISTS (
    SELECT 1 FROM ${recent_session_rows} WHERE user_id = ccmp_id AND session_id IS NOT NULL)
