WITH synced AS (
    SELECT 'accounts' AS origin, rpt_extract_dttm FROM ${voice_accounts}
    UNION ALL SELECT 'roles', rpt_extract_dttm FROM personnel_role
    UNION ALL SELECT 'sessions', rpt_extract_dttm FROM connect_session
)
SELECT feed, min(rpt_extract_dttm) AS first_extract, max(rpt_extract_dttm) AS last_extract,
       count(origin) AS row_count, count(origin) - count(rpt_extract_dttm) AS undated
FROM (VALUES ('accounts'), ('roles'), ('sessions')) feeds (feed) LEFT JOIN synced ON origin = feed
GROUP BY ALL
