SELECT *, (
    SELECT count(*)
    FROM ${sign_ins} JOIN (SELECT DISTINCT personnel_id, ccmp_id FROM ${voice_accounts}) held
      ON user_id = ccmp_id
    WHERE held.personnel_id = claim.personnel_id AND create_dttm >= assignment_start_dttm
      AND create_dttm < coalesce(assignment_end_dttm, 'infinity')
) AS session_count
FROM (SELECT DISTINCT * FROM personnel_assignment WHERE assignment_start_dttm IS NOT NULL) claim
