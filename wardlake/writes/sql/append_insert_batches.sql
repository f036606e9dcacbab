WITH
-- include writes/checked_requests
, ids AS (
    SELECT seq, highest_id + row_number() OVER (PARTITION BY target ORDER BY seq) AS new_id FROM committed
)
SELECT operacion, lote, count(*) AS row_count, count(*) FILTER (NOT valid) AS bad_rows,
       bool_and(valid) AS committed, min(new_id) AS first_id, max(new_id) AS last_id
FROM requests LEFT JOIN ids USING (seq)
WHERE operacion LIKE 'insert%'
GROUP BY ALL
