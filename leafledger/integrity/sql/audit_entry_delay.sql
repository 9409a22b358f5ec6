WITH entered AS (
    SELECT usuario, strftime(fecha_hora, '%Y-%m') AS mes, fecha_hora::DATE - fecha_venta AS delay
    FROM log_auditoria_ventas JOIN venta ON id_venta = id_ventas
    WHERE accion = 'INSERT' AND fecha_hora IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY fecha_hora, id_log) = 1
)
SELECT usuario, mes, count(*) AS sales_entered, avg(delay) AS mean_delay_days,
       max(delay)::INTEGER AS max_delay_days, count(*) FILTER (delay > 30) AS late_sales
FROM entered
GROUP BY ALL
