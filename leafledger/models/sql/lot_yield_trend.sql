WITH points AS (
    SELECT id_lote, year(fecha_cosecha) - 2026 AS x, sum(kilos_cosechados) / hectareas::DOUBLE AS y
    FROM cosecha JOIN lote USING (id_lote)
    WHERE fecha_cosecha < DATE '2026-01-01' AND kilos_cosechados IS NOT NULL AND hectareas > 0
    GROUP BY id_lote, x, hectareas
)
SELECT id_lote, count(*)::INTEGER AS years_used, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS projected_2026,
       if(min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
FROM points
GROUP BY id_lote
HAVING years_used >= 3
