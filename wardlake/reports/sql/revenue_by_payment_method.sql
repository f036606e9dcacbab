SELECT nombre AS metodopago, sum(pago)::DECIMAL(20, 2) AS totalrecaudado
FROM detallecita JOIN catalogo ON tabla = 'metodopago' AND id = id_metodopago
GROUP BY ALL
