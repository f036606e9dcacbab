SELECT id_habitacion, numero,
       if(id_habitacion IN (SELECT id_habitacion FROM hospitalizacion), false, disponible) AS disponible
FROM habitacion
