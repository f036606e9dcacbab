WITH
-- include sources/logical_tables
,
-- include analytics/shift_times
, hours AS (SELECT range::INT AS hour, make_time(range, 0, 0) AS clock FROM range(24)),
rota AS (
    SELECT id_especialidad, hour, count(DISTINCT id_personalmedico) AS n
    FROM personalmedico
    JOIN contratacion USING (id_personalmedico)
    JOIN shifts USING (id_turno)
    JOIN hours ON if(starts < ends, clock >= starts AND clock < ends, clock >= starts OR clock < ends)
    WHERE (fechafin < DATE '2025-07-01') IS NOT TRUE
    GROUP BY ALL
),
booked AS (
    SELECT id_especialidad, hour(fechahora)::INT AS hour, count(*) AS n
    FROM cita JOIN personalmedico ON id_personalmedico = id_medico
    WHERE estado = 'Programada' AND fechahora > TIMESTAMP '2025-07-01 12:00:00'
    GROUP BY ALL
)
SELECT coalesce(r.id_especialidad, b.id_especialidad) AS id_especialidad,
       coalesce(r.hour, b.hour) AS hour, coalesce(r.n, 0) AS doctors, coalesce(b.n, 0) AS bookings
FROM rota r
FULL JOIN booked b ON r.id_especialidad IS NOT DISTINCT FROM b.id_especialidad AND r.hour = b.hour
