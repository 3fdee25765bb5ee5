SELECT outcome, count(*) AS visit_count, sum(value_count)::BIGINT AS value_count,
       sum(value_count)::BIGINT AS written_count
FROM ${conversion_release}
GROUP BY outcome
