SELECT DISTINCT * FROM clinical_event
