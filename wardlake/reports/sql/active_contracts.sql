WITH
-- include sources/logical_tables
SELECT persona.nombre, apellidopaterno, especialidad.nombre AS especialidad, salario
FROM personalmedico
JOIN persona USING (id_persona)
JOIN especialidad USING (id_especialidad)
JOIN contratacion USING (id_personalmedico)
WHERE (fechafin < DATE '2025-07-01') IS NOT TRUE
