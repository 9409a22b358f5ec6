SELECT nombre_completo,
       ((20260228 - strftime(fecha_inicio, '%Y%m%d')::INTEGER) // 10000)::INTEGER AS anios
FROM persona
