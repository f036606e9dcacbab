SELECT id_persona,
       EXISTS (FROM hospitalizacion WHERE id_paciente = id_persona AND fechaalta IS NULL)
           AS hospitalizado
FROM persona
