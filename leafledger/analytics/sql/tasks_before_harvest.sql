WITH last_of_day AS (
    SELECT * FROM tarea
    WHERE fecha IS NOT NULL
    QUALIFY id_tarea = max(id_tarea) OVER (PARTITION BY id_lote, fecha)
)
SELECT id_cosechas, id_tarea, descripcion, (fecha_cosecha - fecha)::INTEGER AS days_since_task,
       (SELECT count(*) FROM tarea
        WHERE tarea.id_lote = cosecha.id_lote AND fecha_cosecha - tarea.fecha BETWEEN 0 AND 90)
       AS tasks_90_days
FROM cosecha
ASOF LEFT JOIN last_of_day ON last_of_day.id_lote = cosecha.id_lote AND fecha_cosecha >= fecha
