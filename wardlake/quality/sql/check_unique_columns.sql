WITH
-- include sources/logical_tables
,
-- include quality/cells
SELECT * FROM unique_values QUALIFY count(*) OVER (PARTITION BY table_name, shared_value) > 1
