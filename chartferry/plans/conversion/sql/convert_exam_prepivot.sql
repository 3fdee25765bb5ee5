SELECT mrn, csn, result_datetime, pivot_column, target_data_val FROM ${named_findings}
