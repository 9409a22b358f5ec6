WITH exact AS (
    SELECT id_cosechas, kilos_cosechados AS kilos,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS per_hectare
    FROM cosecha LEFT JOIN lote USING (id_lote)
)
SELECT id_cosechas, try_cast(per_hectare AS DECIMAL(10, 2)) AS rendimiento,
       coalesce(abs(per_hectare) > 99999999.99, false) AS overflow
FROM exact
