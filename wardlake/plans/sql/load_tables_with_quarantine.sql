WITH RECURSIVE
-- include plans/rejected_rows
SELECT table_name, count(bad) AS rows_read, count(bad) - count(name) AS rows_loaded,
       count(name) AS rows_rejected
FROM table_names
LEFT JOIN input_rows USING (table_name)
LEFT JOIN rejected ON name = table_name AND key IS NOT DISTINCT FROM row_key
GROUP BY table_name
