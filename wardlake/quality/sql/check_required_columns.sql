WITH
-- include sources/logical_tables
,
-- include quality/cells
SELECT DISTINCT table_name, test.key AS rule, row_key
FROM (SELECT table_name, row_key, unnest(map_entries(required)) AS test FROM cells)
WHERE test.value
