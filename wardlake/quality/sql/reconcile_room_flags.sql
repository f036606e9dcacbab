WITH rooms AS (
    SELECT id_habitacion, numero, disponible, max(fechaalta) AS last_discharge,
           count(id_hospitalizacion) FILTER (fechaalta IS NULL) AS open_stays
    FROM habitacion LEFT JOIN hospitalizacion USING (id_habitacion)
    GROUP BY ALL
)
SELECT id_habitacion, numero,
       CASE disponible WHEN true THEN 'free_but_occupied' WHEN false THEN 'blocked_but_empty'
                       ELSE 'flag_missing' END AS finding,
       open_stays, last_discharge
FROM rooms
WHERE disponible IS DISTINCT FROM (open_stays = 0)
