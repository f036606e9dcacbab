SELECT id_persona, nombre, apellidopaterno FROM persona ANTI JOIN personacontacto USING (id_persona)
