WITH fees AS (SELECT id_cita, count(*) AS charges, coalesce(sum(pago), 0) AS fees FROM detallecita GROUP BY 1),
drugs AS (
    SELECT id_cita, count(id_receta) AS prescriptions,
           count(id_receta) FILTER (cantidad IS NULL OR preciounitario IS NULL) AS unpriced,
           coalesce(sum(cantidad * preciounitario::DECIMAL(21, 2)), 0) AS cost
    FROM detallecita
    LEFT JOIN (SELECT DISTINCT * FROM receta) USING (id_detallecita)
    LEFT JOIN catalogo ON tabla = 'medicamento' AND id = id_medicamento
    GROUP BY 1
)
SELECT id_cita, id_persona, charges, fees.fees::DECIMAL(20, 2) AS fees, prescriptions, unpriced,
       cost::DECIMAL(31, 2) AS drug_cost, (fees.fees + cost)::DECIMAL(32, 2) AS total
FROM cita JOIN fees USING (id_cita) JOIN drugs USING (id_cita)
