-- The aggregate that joins a group's values, "v", in the order of their titles.
coalesce(string_agg(v, '; ' ORDER BY result_text NULLS LAST, v), '')
