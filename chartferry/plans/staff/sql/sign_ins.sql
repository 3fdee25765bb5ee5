-- Each complete session once.
SELECT DISTINCT session_id, user_id, create_dttm
FROM connect_session
WHERE session_id IS NOT NULL AND user_id IS NOT NULL AND create_dttm IS NOT NULL
