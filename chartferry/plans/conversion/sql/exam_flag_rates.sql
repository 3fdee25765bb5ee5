SELECT target_data_element, date_trunc('month', result_datetime)::DATE AS result_month,
       count(DISTINCT event_id) AS result_count,
       count(DISTINCT event_id) FILTER (target_data_val = '1') AS normal_count,
       normal_count / result_count AS normal_share
FROM (SELECT *, ${exam_value} AS target_data_val FROM ${conversion_extract})
WHERE ${normal_phrase} IS NOT NULL
GROUP BY 1, 2
