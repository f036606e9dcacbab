WITH
-- include analytics/clashing_stays
SELECT id_hospitalizacion, id_habitacion, count(*) AS clashes FROM clashes GROUP BY ALL
