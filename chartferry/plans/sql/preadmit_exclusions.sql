SELECT DISTINCT pat_enc_csn_id, pat_id, exp_admission_time, department_name,
       CASE WHEN (pat_id IN (SELECT pat_id FROM person)) IS NOT TRUE THEN 'unknown_patient'
            WHEN len(coverages) > 0 THEN 'lapsed'
            ELSE 'uninsured' END AS reason
FROM ${due_admissions}
WHERE pat_enc_csn_id NOT IN (SELECT pat_enc_csn_id FROM ${preadmit_worklist})
