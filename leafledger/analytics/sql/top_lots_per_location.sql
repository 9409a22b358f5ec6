WITH totals AS (
    SELECT id_lote, year(fecha_cosecha)::INTEGER AS anio, sum(kilos_cosechados)::BIGINT AS kilos
    FROM cosecha WHERE fecha_cosecha IS NOT NULL AND kilos_cosechados IS NOT NULL GROUP BY ALL
), yields AS (
    SELECT totals.*, nullif(trim(strip_accents(lower(ubicacion)), ' '), '') AS place,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS rendimiento
    FROM totals JOIN lote USING (id_lote)
    WHERE hectareas > 0
)
SELECT place, anio,
       row_number() OVER (PARTITION BY place, anio ORDER BY rendimiento DESC, id_lote)::INTEGER
       AS yield_rank,
       id_lote, kilos, rendimiento
FROM yields
QUALIFY yield_rank <= 3
