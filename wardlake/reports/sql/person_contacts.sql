SELECT id_persona, persona.nombre, apellidopaterno, numero, catalogo.nombre AS tipocontacto,
       fechainicio, fechafin
FROM personacontacto
JOIN persona USING (id_persona)
JOIN catalogo ON tabla = 'tipocontacto' AND id = id_tipocontacto
WHERE id_contacto IS NOT NULL
