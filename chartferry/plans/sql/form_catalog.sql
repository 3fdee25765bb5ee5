SELECT * EXCLUDE (definition) FROM ${form_fields} WHERE starts_with(definition, 'Optical Rx')
