WITH packed AS (
    SELECT DISTINCT clinical_event_id, result_val AS v,
           try_strptime(result_val[3:16], '%Y%m%d%H%M%S') AS parsed
    FROM clinical_event
    WHERE starts_with(result_val, '0:')
)
SELECT clinical_event_id,
       format('{}-{}-{}', v[3:6], v[7:8], v[9:10]) AS date_text,
       format('{}:{}:{}', v[11:12], v[13:14], v[15:16]) AS time_text,
       if(strftime(parsed, '%Y%m%d%H%M%S') = v[3:16] AND v[3:6] <> '0000', parsed, NULL) AS decoded,
       strftime(decoded, '%m/%d/%Y %H:%M:%S') AS display_text
FROM packed
