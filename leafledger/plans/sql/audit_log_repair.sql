SELECT (SELECT coalesce(max(id_log), 0) FROM log_auditoria_ventas)
       + row_number() OVER (ORDER BY id_ventas) AS id_log,
       id_ventas AS id_venta, 'INSERT' AS accion, 'repair' AS usuario,
       TIMESTAMP '2026-02-28 00:00:00' AS fecha_hora
FROM venta
ANTI JOIN log_auditoria_ventas AS log ON log.id_venta = id_ventas AND log.accion = 'INSERT'
