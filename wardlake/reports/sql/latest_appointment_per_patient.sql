WITH
-- include reports/named_appointments
SELECT paciente, apellidopaterno, fechahora AS fechacita, medico, estado FROM named WHERE is_latest
