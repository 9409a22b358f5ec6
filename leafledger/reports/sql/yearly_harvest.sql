SELECT year(fecha_cosecha)::INTEGER AS anio, sum(kilos_cosechados)::BIGINT AS kilos_anuales
FROM cosecha
GROUP BY ALL
ORDER BY anio NULLS FIRST
