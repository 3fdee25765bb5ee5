SELECT coalesce(string_agg('''' || pivot_column || '''', ', ' ORDER BY pivot_column), '''''')
           AS key_list,
       count(pivot_column) AS key_count
FROM (SELECT DISTINCT pivot_column FROM ${named_findings})
