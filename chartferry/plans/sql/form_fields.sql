-- The fields of all forms in effect, with the form's untrimmed definition.
WITH live AS (
    SELECT * FROM site_reference
    WHERE active_ind = 1 AND beg_effective_dt_tm < TIMESTAMP '2025-07-01 12:00:00'
      AND end_effective_dt_tm > TIMESTAMP '2025-07-01 12:00:00'
)
SELECT trim(form.description, ' ') AS form_name, trim(form.definition, ' ') AS form_def,
       trim(part.description, ' ') AS section, trim(part.definition, ' ') AS section_def,
       (SELECT min(display) FROM site_reference label
        WHERE label.source_table = 'code_value' AND label.code = field.event_cd
       ) AS event_code_display,
       field.event_cd, field.task_assay_cd, field.mnemonic AS dta_mnemonic, form.definition
FROM live form
JOIN site_reference layout ON layout.dcp_form_instance_id = form.dcp_form_instance_id
JOIN live part ON part.dcp_section_ref_id = layout.dcp_section_ref_id
JOIN site_reference box ON box.dcp_section_instance_id = part.dcp_section_instance_id
JOIN site_reference binding ON binding.parent_entity_id = box.dcp_input_ref_id
JOIN site_reference field ON field.task_assay_cd = binding.merge_id
WHERE form.source_table = 'dcp_forms_ref'
  AND layout.source_table = 'dcp_forms_def' AND layout.active_ind = 1
  AND part.source_table = 'dcp_section_ref'
  AND box.source_table = 'dcp_input_ref' AND box.active_ind = 1 AND box.input_type NOT IN (0, 1, 21)
  AND binding.source_table = 'name_value_prefs' AND binding.merge_id > 0
  AND binding.parent_entity_name = 'DCP_INPUT_REF' AND binding.merge_name = 'DISCRETE_TASK_ASSAY'
  AND field.source_table = 'discrete_task_assay'
