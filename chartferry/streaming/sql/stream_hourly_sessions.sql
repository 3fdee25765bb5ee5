SELECT date_trunc('hour', create_dttm) AS hour_start, count(*) AS session_count,
       count(DISTINCT user_id) AS account_count
FROM ${sign_ins}
GROUP BY ALL
