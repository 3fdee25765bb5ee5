WITH members AS ${chart_usernames}
SELECT person_id, username,
       CASE WHEN person_id IN (SELECT person_id FROM ${staff_directory}) THEN 'listed'
            WHEN username IS NULL THEN 'no_username'
            WHEN username IN (SELECT username FROM members JOIN personnel_role USING (personnel_id))
            THEN 'outranked'
            WHEN username IN (SELECT username FROM members) THEN 'no_role'
            WHEN translate(trim(username, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz')
                 IN (SELECT translate(trim(username, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                      'abcdefghijklmnopqrstuvwxyz') FROM members) THEN 'spelling'
            ELSE 'no_alias' END AS outcome,
       (SELECT count(DISTINCT personnel_id) FROM members m WHERE m.username = prsnl.username)
           AS personnel_count
FROM prsnl
