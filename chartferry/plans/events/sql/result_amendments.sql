SELECT clinical_event_id, event_id, valid_from_dt_tm AS changed_at,
       earlier.result_val AS old_val, result_val AS new_val,
       earlier.result_status_cd AS old_status, result_status_cd AS new_status
FROM ${consecutive_versions}
WHERE earlier IS NOT NULL
  AND (old_val IS DISTINCT FROM new_val OR old_status IS DISTINCT FROM new_status)
