WITH RECURSIVE holders AS (
    SELECT DISTINCT person_id, a.alias AS number
    FROM (SELECT person_id, unnest(aliases) AS a FROM person)
    WHERE a.person_alias_type_cd = 10 AND a.alias_pool_cd = 7001 AND a.alias <> ''
), reach (person_id, reached) AS (
    SELECT person_id, person_id FROM person
    UNION
    SELECT reach.person_id, onward.person_id
    FROM reach
    JOIN holders here ON here.person_id = reach.reached
    JOIN holders onward ON onward.number = here.number
)
SELECT person_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
