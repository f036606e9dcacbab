SELECT numero FROM habitacion WHERE disponible IS FALSE
