SELECT ccmp_id, min(create_dttm) AS first_seen, max(create_dttm) AS last_seen,
       CASE WHEN count(session_id) = 0 THEN 'never'
            WHEN last_seen > TIMESTAMP '2024-10-01 12:00:00' THEN 'recent'
            ELSE 'idle' END AS usage_state
FROM (SELECT DISTINCT ccmp_id FROM ${voice_accounts} WHERE ccmp_id IS NOT NULL)
LEFT JOIN connect_session ON user_id = ccmp_id AND session_id IS NOT NULL
GROUP BY ccmp_id
