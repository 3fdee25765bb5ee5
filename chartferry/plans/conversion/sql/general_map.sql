-- The usable lines of the general map.
SELECT * FROM ${concept_map_load} WHERE usable AND file_name = 'general.csv'
