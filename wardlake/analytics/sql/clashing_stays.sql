nights AS (SELECT *, coalesce(fechaalta, DATE '2025-07-02') AS leaves FROM hospitalizacion),
clashes AS (
    SELECT a.id_hospitalizacion, id_habitacion, a.id_paciente, b.id_paciente AS roommate
    FROM nights a JOIN nights b USING (id_habitacion)
    WHERE a.id_hospitalizacion <> b.id_hospitalizacion
      AND a.fechaingreso < least(a.leaves, b.leaves) AND b.fechaingreso < least(a.leaves, b.leaves)
)
