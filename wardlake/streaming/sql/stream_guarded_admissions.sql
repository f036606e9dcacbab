WITH
-- include writes/checked_requests
SELECT id_habitacion, seq, id_persona AS id_paciente, id_medico, date_from AS fechaingreso
FROM room_holders
