WITH
-- include writes/checked_requests
SELECT date_trunc('hour', emitida) AS hour_start, count(*) FILTER (valid) AS accepted,
       count(*) FILTER (NOT valid) AS rejected
FROM requests
WHERE operacion = 'RegistrarResultadoExamen'
GROUP BY ALL
