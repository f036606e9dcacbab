WITH RECURSIVE
-- include sources/logical_tables
,
-- include quality/cells
,
-- include plans/input_rows
, shared AS (FROM unique_values QUALIFY count(*) OVER (PARTITION BY table_name, shared_value) > 1),
counts AS (
    SELECT table_name, count(bad) AS rows_read,
           count(*) FILTER (bad OR shared_value IS NOT NULL) AS bad_rows
    FROM table_names LEFT JOIN input_rows USING (table_name) LEFT JOIN shared USING (table_name, row_key)
    GROUP BY ALL
),
not_loaded(name) AS (
    SELECT table_name FROM counts WHERE bad_rows > 0
    UNION
    SELECT table_name FROM pointers JOIN not_loaded ON parent = name
)
SELECT table_name, rows_read, bad_rows,
       CASE WHEN bad_rows > 0 THEN 'failed' WHEN name IS NULL THEN 'loaded' ELSE 'blocked' END AS status,
       if(name IS NULL, rows_read, 0) AS rows_written
FROM counts LEFT JOIN not_loaded ON name = table_name
