WITH chart AS ${current_events}
SELECT f.event_id AS form_event_id, f.person_id, f.encntr_id, f.event_title_text AS form_name,
       f.event_end_dt_tm AS form_datetime, s.event_title_text AS section_name, r.event_id,
       r.verified_dt_tm AS result_datetime, r.event_title_text AS result_text, r.event_cd,
       r.result_val
FROM chart f
JOIN chart s ON s.parent_event_id = f.event_id AND s.event_id <> f.event_id
JOIN chart r ON r.parent_event_id = s.event_id
WHERE f.ods_update_dt_tm > f.event_end_dt_tm + INTERVAL 2 DAY
