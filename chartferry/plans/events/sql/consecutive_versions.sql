-- Each distinct event row, with the version before it as "earlier".
SELECT *, lag(e) OVER (
    PARTITION BY event_id ORDER BY valid_from_dt_tm NULLS FIRST, clinical_event_id) AS earlier
FROM (SELECT DISTINCT * FROM clinical_event) e
