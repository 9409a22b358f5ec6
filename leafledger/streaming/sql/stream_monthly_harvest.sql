SELECT strftime(fecha_cosecha, '%Y-%m') AS mes, count(*) AS harvests,
       sum(kilos_cosechados)::BIGINT AS kilos_totales
FROM cosecha
GROUP BY ALL
