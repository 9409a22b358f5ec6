SELECT coalesce(id_ventas, id_venta) AS id_venta,
       CASE WHEN id_ventas IS NULL THEN 'no_sale'
            WHEN count(id_log) = 0 THEN 'not_logged'
            ELSE 'logged_repeatedly' END AS finding,
       count(id_log) AS log_rows, min(fecha_hora) AS first_logged, monto
FROM venta
FULL JOIN (FROM log_auditoria_ventas WHERE accion = 'INSERT' AND id_venta IS NOT NULL) AS entries
    ON id_venta = id_ventas
GROUP BY id_ventas, entries.id_venta, monto
HAVING id_ventas IS NULL OR count(id_log) <> 1
