SELECT pat_enc_csn_id, min(pat_mrn_id) AS pat_mrn_id, exp_admission_time, adt_pat_class_c,
       len(valid_coverages)::INT AS coverage_count
FROM ${due_admissions} JOIN person USING (pat_id)
WHERE coverage_count > 0
GROUP BY ALL
