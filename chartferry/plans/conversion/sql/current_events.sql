-- Signed or amended event rows that had not expired by today.
SELECT * FROM clinical_event
WHERE result_status_cd IN (25, 34, 35) AND valid_until_dt_tm > TIMESTAMP '2025-07-01'
