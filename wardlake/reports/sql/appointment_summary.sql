WITH
-- include reports/named_appointments
SELECT id_cita, paciente, id_medico AS id_personalmedico, medico, fechahora, estado FROM named
