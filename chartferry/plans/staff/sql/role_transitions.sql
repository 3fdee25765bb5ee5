WITH spells AS ${role_history_intervals}
SELECT a.role_name AS from_role, b.role_name AS to_role, count(*) AS move_count,
       count(DISTINCT a.personnel_id) AS staff_count,
       avg(epoch_us(a.valid_until) - epoch_us(a.valid_from)) / 86400e6 AS mean_days_held
FROM spells a JOIN spells b ON b.personnel_id = a.personnel_id AND b.spell_no = a.spell_no + 1
GROUP BY ALL
