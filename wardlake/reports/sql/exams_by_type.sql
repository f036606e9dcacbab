SELECT nombre AS tipoexamen, count(*) AS total
FROM (SELECT DISTINCT * FROM resultadoexamen WHERE id_resultadoexamen IS NOT NULL)
JOIN catalogo ON tabla = 'tipoexamen' AND id = id_tipoexamen
GROUP BY ALL
