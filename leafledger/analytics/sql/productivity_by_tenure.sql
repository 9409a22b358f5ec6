WITH roles(spelling) AS (VALUES ('Capataz'), ('Cosechero'), ('Administrativo'), ('Encargado'))
SELECT spelling AS rol,
       ((strftime(fecha_cosecha, '%Y%m%d')::INTEGER - strftime(fecha_inicio, '%Y%m%d')::INTEGER)
        // 10000)::INTEGER AS antiguedad,
       count(DISTINCT id_personal) AS workers, count(*) AS harvests,
       sum(kilos_cosechados)::BIGINT AS kilos, kilos / harvests AS mean_kilos
FROM cosecha
JOIN persona USING (id_personal)
LEFT JOIN roles ON rtrim(strip_accents(lower(rol)), ' ') = lower(spelling)
WHERE kilos_cosechados IS NOT NULL AND fecha_inicio <= fecha_cosecha
GROUP BY spelling, antiguedad
