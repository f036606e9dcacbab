WITH calls AS (
    SELECT DISTINCT seq, id_persona, emitida, operacion FROM solicitud
    WHERE id_persona IS NOT NULL AND operacion IN (
        'AsignarContactoPersona', 'HospitalizarPaciente', 'RegistrarHospitalizacion',
        'RegistrarResultadoExamen', 'insert_cita'
    )
), paused AS (
    SELECT *, emitida - lag(emitida) OVER (PARTITION BY id_persona ORDER BY emitida, seq) AS pause
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 6 HOUR)
              OVER (PARTITION BY id_persona ORDER BY emitida, seq) AS burst
    FROM paused
)
SELECT id_persona, min(emitida) AS first_call, max(emitida) AS last_call, count(*) AS calls,
       count(DISTINCT operacion)::INT AS operations
FROM numbered
GROUP BY id_persona, burst
