WITH
-- include sources/logical_tables
,
-- include quality/cells
SELECT table_name, if(row_key IS NULL, 'null_key', 'duplicate_key') AS rule, row_key,
       count(*) AS row_count
FROM cells
GROUP BY table_name, row_key
HAVING row_key IS NULL OR row_count > 1
