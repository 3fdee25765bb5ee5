SELECT extension, count(DISTINCT personnel_id) AS holder_count,
       string_agg(DISTINCT personnel_id, ', ' ORDER BY personnel_id) AS holders
FROM ${voice_accounts} JOIN personnel USING (personnel_id)
WHERE delete_ind IS NOT TRUE AND extension <> ''
GROUP BY ALL
HAVING holder_count > 1
