WITH
-- include writes/checked_requests
SELECT seq, if(r.valid, 'accepted', 'constraint_violation') AS status, s.new_id AS id_personacontacto,
       s.id_persona, s.id_contacto, s.date_from AS fechainicio, s.date_to AS fechafin
FROM requests r LEFT JOIN stored s USING (seq)
WHERE r.operacion = 'AsignarContactoPersona'
