-- Visit numbers, with the time at which each ends.
SELECT encntr_id, alias AS csn, end_effective_dt_tm AS csn_end
FROM encntr_alias
WHERE encntr_alias_type_cd = 1077
