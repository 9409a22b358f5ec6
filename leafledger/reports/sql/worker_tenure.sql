SELECT DISTINCT id_personal,
       ((20260228 - strftime(fecha_inicio, '%Y%m%d')::INTEGER) // 10000)::INTEGER AS antiguedad
FROM carga_tarea LEFT JOIN persona USING (id_personal)
