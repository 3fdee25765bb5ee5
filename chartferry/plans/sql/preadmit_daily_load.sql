SELECT exp_admission_time::DATE AS admission_date, department_name, adt_pat_class_c,
       count(*) AS admissions,
       count(*) FILTER (len(valid_coverages) > 0) AS covered,
       count(*) FILTER (len(valid_coverages) = 0 AND len(coverages) > 0) AS lapsed,
       count(*) FILTER (coalesce(len(coverages), 0) = 0) AS uninsured
FROM (SELECT DISTINCT ON (pat_enc_csn_id) * FROM ${due_admissions})
GROUP BY ALL
