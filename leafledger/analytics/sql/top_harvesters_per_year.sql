WITH totals AS (
    SELECT year(fecha_cosecha)::INTEGER AS anio, id_personal, nombre_completo,
           sum(kilos_cosechados)::BIGINT AS kilos, count(DISTINCT fecha_cosecha) AS days_worked
    FROM cosecha JOIN persona USING (id_personal)
    WHERE fecha_cosecha IS NOT NULL AND kilos_cosechados IS NOT NULL
    GROUP BY ALL
)
SELECT anio, id_personal, nombre_completo,
       rank() OVER (PARTITION BY anio ORDER BY kilos DESC)::INTEGER AS kilos_rank,
       kilos, days_worked, kilos / nullif(sum(kilos) OVER (PARTITION BY anio), 0) AS share_of_year
FROM totals
QUALIFY kilos_rank <= 10
