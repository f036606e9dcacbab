WITH
-- include writes/checked_requests
, rooms AS (
    SELECT *, id_habitacion IN (
        SELECT id_habitacion FROM stored WHERE operacion = 'HospitalizarPaciente'
    ) AS taken
    FROM habitacion
)
SELECT id_habitacion, numero, if(taken, false, disponible) AS disponible,
       taken AND rooms.disponible IS NOT FALSE AS changed
FROM rooms
