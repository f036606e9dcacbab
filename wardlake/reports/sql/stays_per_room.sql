SELECT id_habitacion,
       (SELECT count(*) FROM hospitalizacion stay WHERE stay.id_habitacion = room.id_habitacion)
           AS cantidadpacientes
FROM habitacion room
