WITH versions AS (
    SELECT * FROM personnel_role
    WHERE rpt_version IS NOT NULL AND rpt_extract_dttm IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY personnel_id, rpt_version ORDER BY role_id, role_name, rpt_extract_dttm) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY personnel_id ORDER BY rpt_version)
              - row_number() OVER (PARTITION BY personnel_id, role_id ORDER BY rpt_version) AS run
    FROM versions
), spells AS (
    SELECT personnel_id, role_id, run, first(role_name ORDER BY rpt_version) AS role_name,
           min(rpt_version) AS first_version, arg_min(rpt_extract_dttm, rpt_version) AS valid_from,
           count(*) AS version_count
    FROM runs
    GROUP BY ALL
)
SELECT personnel_id, (row_number() OVER career)::INT AS spell_no, role_id, role_name, first_version,
       valid_from, lead(valid_from) OVER career AS valid_until, version_count
FROM spells
WINDOW career AS (PARTITION BY personnel_id ORDER BY first_version)
