-- include sources/logical_tables
,
-- include quality/cells
,
-- include plans/input_rows
, at_fault AS (
    SELECT table_name, row_key FROM input_rows WHERE bad
    UNION ALL
    SELECT table_name, row_key FROM input_rows JOIN unique_values USING (table_name, row_key)
    WHERE NOT bad
    QUALIFY row_key > min(row_key) OVER (PARTITION BY table_name, shared_value)
),
rejected(name, key) AS (
    FROM at_fault
    UNION
    SELECT table_name, row_key FROM pointers JOIN rejected ON parent = name AND id = key
)
