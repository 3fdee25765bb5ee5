-- Each member of the messaging system once per alias entry that holds a chart username.
SELECT personnel_id, delete_ind, accounts, a.alias_id AS username
FROM (SELECT *, unnest(aliases) AS a FROM personnel)
WHERE a.alias_context = 'USERNAME' AND a.alias_issuer = 'CHART'
