SELECT DISTINCT id_receta, catalogo.nombre AS medicamento, cantidad, dosis, persona.nombre AS paciente
FROM persona
JOIN cita USING (id_persona)
JOIN detallecita USING (id_cita)
JOIN receta USING (id_detallecita)
JOIN catalogo ON tabla = 'medicamento' AND id = id_medicamento
