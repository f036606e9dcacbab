SELECT id_habitacion, numero,
       NOT EXISTS (FROM hospitalizacion WHERE id_habitacion = room.id_habitacion AND fechaalta IS NULL)
           AS disponible
FROM habitacion room
