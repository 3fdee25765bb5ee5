SELECT *, EXISTS (
    SELECT 1 FROM ${voice_accounts} JOIN personnel_assignment USING (personnel_id)
    WHERE ccmp_id = user_id AND assignment_start_dttm <= create_dttm
      AND coalesce(assignment_end_dttm, 'infinity') > create_dttm
) AS on_assignment
FROM ${sign_ins}
