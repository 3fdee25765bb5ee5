-- Confirmed admissions of the next 14 days, each with the list of its valid coverages.
SELECT *, [c FOR c IN coverages
           IF c.line IN (1, 2) AND coalesce(c.term_date, exp_admission_time) >= exp_admission_time
          ] AS valid_coverages
FROM pat_enc_hsp
WHERE adt_pat_class_c IN ('2', '4', '11') AND admit_conf_stat_c = 1
  AND exp_admission_time BETWEEN TIMESTAMP '2025-07-01' AND TIMESTAMP '2025-07-15'
