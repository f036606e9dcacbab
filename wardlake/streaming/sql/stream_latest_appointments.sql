SELECT id_cita, id_persona, id_medico, estado, fechahora
FROM cita
WHERE id_persona IS NOT NULL
QUALIFY fechahora = max(fechahora) OVER (PARTITION BY id_persona)
