SELECT name_full_formatted, username, role_name, ccmp_id, extension
FROM ${staff_directory}
WHERE active_ind = 1 AND ccmp_id IS NOT NULL AND starts_with(extension, '555')
