WITH
-- include writes/checked_requests
SELECT seq, target AS table_name,
       highest_id + row_number() OVER (PARTITION BY target ORDER BY seq) AS new_id
FROM requests
WHERE target <> 'personalmedico'
