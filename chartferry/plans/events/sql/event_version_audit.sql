SELECT event_id, count(*) AS version_count,
       count(*) FILTER (valid_until_dt_tm > TIMESTAMP '2025-07-01') AS open_count,
       count(*) FILTER (earlier.valid_until_dt_tm < valid_from_dt_tm) AS gap_count,
       count(*) FILTER (earlier.valid_until_dt_tm > valid_from_dt_tm) AS overlap_count
FROM ${consecutive_versions}
GROUP BY ALL
HAVING open_count <> 1 OR gap_count + overlap_count > 0
