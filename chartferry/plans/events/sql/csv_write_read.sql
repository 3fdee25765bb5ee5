SELECT coalesce(COLUMNS(lambda c: c NOT LIKE '%dt_tm')::VARCHAR, ''),
       coalesce(strftime(COLUMNS(lambda c: c LIKE '%dt_tm'), '%Y-%m-%d %H:%M:%S.%f'), '')
FROM clinical_event
