WITH
-- include reports/named_appointments
SELECT paciente, medico, motivo, pago FROM named JOIN detallecita USING (id_cita)
