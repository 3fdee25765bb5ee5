SELECT personnel_id, name_full_formatted, username, role_name,
       CASE WHEN ccmp_id IS NULL THEN 'account'
            WHEN extension IS NULL OR extension = '' THEN 'extension' END AS missing
FROM ${staff_directory}
WHERE active_ind = 1 AND delete_ind IS NOT TRUE AND starts_with(role_name, 'CONNECT')
  AND missing IS NOT NULL
