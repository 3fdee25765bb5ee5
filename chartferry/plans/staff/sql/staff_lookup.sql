WITH accounts AS ${voice_accounts},
identifiers AS (
    SELECT 'personnel_id' AS id_kind, personnel_id AS id_value, personnel_id FROM personnel
    UNION SELECT 'username', username, personnel_id FROM ${chart_usernames}
    UNION SELECT 'ccmp_id', ccmp_id, personnel_id FROM accounts
    UNION SELECT 'extension', extension, personnel_id FROM accounts
    UNION SELECT 'directory_entry_id', directory_entry_id, personnel_id FROM accounts
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY personnel_id) AS claims
    FROM (SELECT DISTINCT * FROM personnel_assignment)
    QUALIFY row_number() OVER (
        PARTITION BY personnel_id
        ORDER BY assignment_start_dttm DESC NULLS FIRST, assignment_end_dttm DESC NULLS FIRST,
                 care_position_name) = 1
)
SELECT id_kind, id_value, personnel_id, name_full_formatted, role_name,
       coalesce(claims, 0) AS claim_count, care_position_name, assignment_start_dttm,
       assignment_end_dttm
FROM identifiers
LEFT JOIN ${staff_current_role} USING (personnel_id)
LEFT JOIN latest USING (personnel_id)
WHERE id_value != ''
