SELECT event_id, form_name, result_text, target_data_element, result_val,
       ${prescription_value} AS target_data_val
FROM ${conversion_extract}
