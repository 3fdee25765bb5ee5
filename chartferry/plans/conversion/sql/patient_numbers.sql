-- Active patient numbers, with the time at which each ends.
SELECT person_id, name_last_key, a.alias AS mrn, a.end_effective_dt_tm AS mrn_end
FROM (SELECT person_id, name_last_key, unnest(aliases) AS a FROM person)
WHERE a.person_alias_type_cd = 10 AND a.alias_pool_cd = 7001 AND a.active_ind = 1
