WITH stays AS (
    FROM hospitalizacion
    WHERE id_paciente IS NOT NULL AND fechaingreso IS NOT NULL AND (fechaalta < fechaingreso) IS NOT TRUE
)
SELECT a.id_hospitalizacion, a.id_paciente, (a.fechaalta - a.fechaingreso)::INT AS nights,
       min(b.fechaingreso) AS next_admission,
       coalesce(min(b.fechaingreso) <= a.fechaalta + 30, false) AS readmitted
FROM stays a
LEFT JOIN stays b
  ON b.id_paciente = a.id_paciente AND b.fechaingreso >= a.fechaalta AND b.fechaingreso > a.fechaingreso
WHERE a.fechaalta IS NOT NULL
GROUP BY a.id_hospitalizacion, a.id_paciente, a.fechaingreso, a.fechaalta
