SELECT DISTINCT name_full_formatted, username, role_name, ccmp_id, extension,
       0::BIGINT AS session_number
FROM ${staff_directory}
WHERE active_ind = 1 AND active_status_dt_tm < TIMESTAMP '2024-10-01 12:00:00'
  AND ccmp_id IS NOT NULL AND extension IS NOT NULL AND starts_with(role_name, 'CONNECT')
  AND NOT EXISTS (SELECT 1 FROM connect_session WHERE user_id = ccmp_id AND session_id IS NOT NULL)
ORDER BY role_name, username, ccmp_id, extension, name_full_formatted
LIMIT 2000
