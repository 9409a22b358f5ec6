WITH totals AS (
    SELECT id_lote, count(*) AS harvests, sum(kilos_cosechados)::BIGINT AS kilos,
           max(fecha_cosecha) AS last_harvest
    FROM cosecha GROUP BY ALL
)
SELECT id_lote, nombre_lote, harvests, kilos AS total_kilos_historico, last_harvest,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS rendimiento
FROM totals JOIN lote USING (id_lote)
