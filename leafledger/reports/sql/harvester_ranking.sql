SELECT any_value(nombre_completo) AS nombre_completo,
       sum(kilos_cosechados)::BIGINT AS kilos_totales, count(*) AS cantidad_jornadas
FROM cosecha JOIN persona USING (id_personal)
GROUP BY id_personal
ORDER BY kilos_totales DESC NULLS LAST, id_personal
