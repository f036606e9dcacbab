WITH best AS (
    SELECT DISTINCT ON (id_persona) id_persona, id_contacto, numero
    FROM personacontacto
    WHERE id_contacto IS NOT NULL AND numero IS NOT NULL
      AND DATE '2025-07-01' BETWEEN fechainicio AND coalesce(fechafin, DATE '2025-07-01')
    ORDER BY fechainicio DESC, id_personacontacto DESC
)
SELECT id_cita, id_persona, fechahora, id_contacto, numero
FROM cita LEFT JOIN best USING (id_persona)
WHERE estado = 'Programada' AND id_persona IS NOT NULL AND fechahora > TIMESTAMP '2025-07-01 12:00:00'
