SELECT id_personalmedico, nombre,
       (SELECT count(*) FROM hospitalizacion WHERE id_medico = id_personalmedico) AS total
FROM personalmedico JOIN persona USING (id_persona)
