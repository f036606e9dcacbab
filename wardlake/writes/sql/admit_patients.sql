WITH
-- include writes/checked_requests
SELECT seq, if(r.valid, 'accepted', 'constraint_violation') AS status, s.new_id AS id_hospitalizacion,
       s.id_persona AS id_paciente, s.id_habitacion, s.id_medico, s.date_from AS fechaingreso
FROM requests r LEFT JOIN stored s USING (seq)
WHERE r.operacion = 'HospitalizarPaciente'
