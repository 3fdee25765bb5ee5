SELECT result_text, target_data_element, result_val, count(DISTINCT event_id) AS result_count
FROM ${exam_value_rules}
WHERE target_data_val = '0'
  AND translate(trim(result_val, ' .'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      = lower(${normal_phrase})
GROUP BY ALL
