WITH
-- include sources/logical_tables
,
-- include quality/cells
SELECT DISTINCT table_name, col AS rule, row_key, id AS missing_id FROM dangling
