WITH
-- include writes/checked_requests
SELECT seq, if(r.valid, 'accepted', 'constraint_violation') AS status, s.new_id AS id_resultadoexamen,
       s.id_persona, s.id_catalogo AS id_tipoexamen, s.texto AS resultado
FROM requests r LEFT JOIN stored s USING (seq)
WHERE r.operacion = 'RegistrarResultadoExamen'
