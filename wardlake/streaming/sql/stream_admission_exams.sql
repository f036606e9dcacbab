WITH calls AS (
    SELECT DISTINCT seq, id_persona, emitida, operacion FROM solicitud
), exams AS (
    FROM calls WHERE operacion = 'RegistrarResultadoExamen'
)
SELECT a.seq, a.id_persona, a.emitida AS admitted_at, count(e.seq) AS exams,
       first(e.seq ORDER BY e.emitida, e.seq) AS first_exam_seq, min(e.emitida) AS first_exam_at
FROM calls a
LEFT JOIN exams e
    ON e.id_persona = a.id_persona AND e.emitida BETWEEN a.emitida AND a.emitida + INTERVAL 48 HOUR
WHERE a.operacion IN ('HospitalizarPaciente', 'RegistrarHospitalizacion')
GROUP BY ALL
