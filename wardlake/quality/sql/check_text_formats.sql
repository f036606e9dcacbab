WITH
-- include sources/logical_tables
,
-- include quality/cells
SELECT table_name, test.key AS rule, row_key, 'too_long' AS fault
FROM (SELECT table_name, row_key, unnest(map_entries(lengths)) AS test FROM cells)
WHERE test.value
UNION
SELECT 'turno', name, id_turno, 'malformed'
FROM (UNPIVOT turno ON horainicio, horafin)
WHERE NOT regexp_full_match(value, ' *([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
