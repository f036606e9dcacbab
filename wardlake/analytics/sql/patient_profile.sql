SELECT id_persona,
    (SELECT count(*) FROM cita WHERE id_persona = p.id_persona) AS appointments,
    (SELECT max(fechahora) FROM cita WHERE id_persona = p.id_persona) AS latest_appointment,
    (SELECT coalesce(sum(pago), 0)::DECIMAL(20, 2) FROM cita JOIN detallecita USING (id_cita)
     WHERE id_persona = p.id_persona) AS total_paid,
    (SELECT count(DISTINCT id_receta)
     FROM cita JOIN detallecita USING (id_cita) JOIN receta USING (id_detallecita)
     WHERE id_persona = p.id_persona) AS prescriptions,
    (SELECT count(*) FROM hospitalizacion WHERE id_paciente = p.id_persona) AS stays,
    EXISTS (FROM hospitalizacion WHERE id_paciente = p.id_persona AND fechaalta IS NULL) AS admitted,
    (SELECT count(id_resultadoexamen) FROM (SELECT DISTINCT * FROM resultadoexamen)
     WHERE id_persona = p.id_persona) AS exams,
    EXISTS (FROM personacontacto WHERE id_persona = p.id_persona) AS has_contact
FROM persona p
