WITH nights AS (SELECT DATE '2025-07-01' - range::INT AS night FROM range(90)),
used AS (
    SELECT DISTINCT id_habitacion, night
    FROM hospitalizacion JOIN nights ON night >= fechaingreso AND (night >= fechaalta) IS NOT TRUE
)
SELECT id_habitacion, numero, count(night) AS nights_in_use, count(night) / 90 AS rate
FROM habitacion LEFT JOIN used USING (id_habitacion)
GROUP BY ALL
