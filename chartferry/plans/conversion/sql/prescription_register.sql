WITH results AS ${form_results_flatten},
numbers AS (
    SELECT form_event_id, person_id, form_datetime, result_val,
           unnest(regexp_extract(result_text,
               '^Vision Correction (OD|OS) (Sphere|Cylinder|Axis|Base Curve) (GL|SCL|GP)$',
               ['eye', 'measure', 'lens_type'])),
           if(result_val SIMILAR TO '[-+]?[0-9]{1,3}(\.[0-9]{1,2})?',
              try_cast(result_val AS DOUBLE) + 0, NULL) AS number
    FROM results
), measures AS (
    SELECT form_event_id, person_id, form_datetime, lens_type, eye, measure,
           count(DISTINCT number) AS answers, min(number) AS answer,
           count(result_val) > count(number) AS unreadable
    FROM numbers WHERE eye != '' GROUP BY ALL
), dates AS (
    SELECT form_event_id, result_val AS v,
           regexp_extract(result_text, '^Vision Correction Expiration Date (GL|SCL|GP)$', 1) AS lens_type,
           try_strptime(v[3:16], '%Y%m%d%H%M%S') AS parsed,
           if('0:' || strftime(parsed, '%Y%m%d%H%M%S') = v[1:16] AND v[3:6] != '0000',
              parsed::DATE, NULL) AS expiry
    FROM results
), expiries AS (
    SELECT form_event_id, lens_type, count(DISTINCT expiry) AS expiry_count, min(expiry) AS first_expiry,
           count(v) > count(expiry) AS undated
    FROM dates GROUP BY ALL
)
SELECT form_event_id, person_id, form_datetime, lens_type, eye,
       min(answer) FILTER (answers = 1 AND measure = 'Sphere') AS sphere,
       min(answer) FILTER (answers = 1 AND measure = 'Cylinder') AS cylinder,
       min(answer) FILTER (answers = 1 AND measure = 'Axis') AS axis,
       min(answer) FILTER (answers = 1 AND measure = 'Base Curve') AS base_curve,
       min(first_expiry) FILTER (expiry_count = 1) AS expires_on,
       CASE WHEN bool_or(answers > 1 OR expiry_count > 1) THEN 'conflict'
            WHEN bool_or(unreadable OR undated) THEN 'unreadable' ELSE 'ok' END AS quality,
       person_id IS NOT NULL AND row_number() OVER (
           PARTITION BY person_id, lens_type, eye
           ORDER BY form_datetime DESC NULLS LAST, form_event_id DESC) = 1 AS is_latest
FROM measures LEFT JOIN expiries USING (form_event_id, lens_type)
GROUP BY form_event_id, person_id, form_datetime, lens_type, eye
