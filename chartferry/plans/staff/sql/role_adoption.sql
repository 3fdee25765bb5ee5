SELECT role_name, count(*) AS staff_count, count(ccmp_id) AS with_account,
       count(*) FILTER (ccmp_id IN (
           SELECT user_id FROM connect_session WHERE session_id IS NOT NULL)) AS ever_connected,
       count(*) FILTER (ccmp_id IN (
           SELECT user_id FROM ${recent_session_rows} WHERE session_id IS NOT NULL
       )) AS recently_connected,
       recently_connected / nullif(with_account, 0) AS recent_share
FROM ${staff_directory}
WHERE active_ind = 1
GROUP BY role_name
