SELECT strftime(fecha_cosecha, '%Y-%m') AS mes, sum(kilos_cosechados)::BIGINT AS kilos_totales
FROM cosecha
GROUP BY ALL
ORDER BY mes NULLS FIRST
