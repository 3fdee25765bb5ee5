WITH holders AS (SELECT DISTINCT personnel_id, ccmp_id AS held FROM ${voice_accounts}),
     listed AS (SELECT held, ccmp_id AS shown FROM holders JOIN ${staff_directory} USING (personnel_id)),
     sign_ins AS (FROM connect_session WHERE session_id IS NOT NULL AND user_id IS NOT NULL)
SELECT account_id,
       CASE WHEN NOT EXISTS (FROM holders WHERE held = account_id) THEN 'unsynced'
            WHEN account_id IN (SELECT shown FROM listed) THEN 'reported'
            WHEN account_id IN (SELECT held FROM listed) THEN 'other_account'
            ELSE 'holder_unlisted' END AS outcome,
       (SELECT count(*) FROM holders WHERE held = account_id) AS holder_count,
       (SELECT count(*) FROM sign_ins WHERE user_id = account_id) AS session_count,
       (SELECT max(create_dttm) FROM sign_ins WHERE user_id = account_id) AS last_seen,
       account_id IN (SELECT user_id FROM sign_ins) AND EXISTS (
           FROM listed
           WHERE held = account_id AND (shown IS NULL OR shown NOT IN (SELECT user_id FROM sign_ins))
       ) AS hides_use
FROM (SELECT held AS account_id FROM holders UNION SELECT user_id FROM connect_session)
WHERE account_id IS NOT NULL
