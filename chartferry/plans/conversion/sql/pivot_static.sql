WITH cells AS (
    SELECT mrn, csn, result_datetime, coalesce(target_cui, '') AS cui, target_data_val
    FROM ${named_findings}
    QUALIFY row_number() OVER (
        PARTITION BY mrn, csn, result_datetime, cui
        ORDER BY target_exam_area DESC NULLS FIRST, target_data_element DESC NULLS FIRST) = 1
), records AS (
    SELECT mrn, csn, result_datetime, map(list(cui), list(target_data_val)) AS cell
    FROM cells
    GROUP BY ALL
)
SELECT mrn, csn, result_datetime,
       coalesce(cell['EYE#101'], '') AS eye_101,
       coalesce(cell['EYE#102'], '') AS eye_102,
       coalesce(cell['EYE#103'], '') AS eye_103,
       coalesce(cell['EYE#104'], '') AS eye_104,
       coalesce(cell['EYE#105'], '') AS eye_105,
       coalesce(cell['EYE#106'], '') AS eye_106,
       coalesce(cell['EYE#107'], '') AS eye_107,
       coalesce(cell['EYE#108'], '') AS eye_108,
       coalesce(cell['EYE#109'], '') AS eye_109,
       coalesce(cell['EYE#110'], '') AS eye_110,
       coalesce(cell['EYE#111'], '') AS eye_111,
       coalesce(cell['EYE#112'], '') AS eye_112,
       coalesce(cell['EYE#113'], '') AS eye_113,
       coalesce(cell['EYE#114'], '') AS eye_114,
       coalesce(cell['EYE#115'], '') AS eye_115,
       coalesce(cell['EYE#116'], '') AS eye_116,
       coalesce(cell['EYE#117'], '') AS eye_117,
       coalesce(cell['EYE#118'], '') AS eye_118,
       coalesce(cell['EYE#119'], '') AS eye_119,
       coalesce(cell['EYE#120'], '') AS eye_120,
       coalesce(cell['EYE#121'], '') AS eye_121,
       coalesce(cell['EYE#122'], '') AS eye_122,
       coalesce(cell['EYE#123'], '') AS eye_123,
       coalesce(cell['EYE#124'], '') AS eye_124,
       coalesce(cell['EYE#125'], '') AS eye_125
FROM records
