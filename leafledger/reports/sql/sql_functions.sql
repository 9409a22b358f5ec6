WITH looked_up AS (
    SELECT DISTINCT id_cosecha, fecha_inicio, kilos_cosechados AS kilos,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS per_hectare
    FROM carga_entrega
    LEFT JOIN cosecha ON id_cosechas = id_cosecha
    LEFT JOIN lote USING (id_lote)
    LEFT JOIN persona USING (id_personal)
)
SELECT id_cosecha, try_cast(per_hectare AS DECIMAL(10, 2)) AS rendimiento,
       ((20260228 - strftime(fecha_inicio, '%Y%m%d')::INTEGER) // 10000)::INTEGER AS antiguedad
FROM looked_up
