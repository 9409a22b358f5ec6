WITH stored(table_name, row_count, min_key, max_key, null_cells) AS (
    SELECT 'lote', count(*), min(id_lote), max(id_lote),
           4 * count(*) - count(nombre_lote) - count(hectareas) - count(ubicacion) -
           count(fecha_plantacion)
    FROM lote
    UNION ALL
    SELECT 'persona', count(*), min(id_personal), max(id_personal),
           4 * count(*) - count(nombre_completo) - count(rol) - count(fecha_inicio) - count(estado)
    FROM persona
    UNION ALL
    SELECT 'cliente', count(*), min(id_cliente), max(id_cliente),
           1 * count(*) - count(nombre)
    FROM cliente
    UNION ALL
    SELECT 'cosecha', count(*), min(id_cosechas), max(id_cosechas),
           4 * count(*) - count(id_lote) - count(id_personal) - count(fecha_cosecha) -
           count(kilos_cosechados)
    FROM cosecha
    UNION ALL
    SELECT 'entrega', count(*), min(id_entrega), max(id_entrega),
           3 * count(*) - count(id_cosecha) - count(fecha_entrega) - count(kilos_entregados)
    FROM entrega
    UNION ALL
    SELECT 'venta', count(*), min(id_ventas), max(id_ventas),
           5 * count(*) - count(id_entrega) - count(id_cliente) - count(fecha_venta) - count(monto)
           -
           count(metodo_pago)
    FROM venta
    UNION ALL
    SELECT 'tarea', count(*), min(id_tarea), max(id_tarea),
           4 * count(*) - count(id_lote) - count(id_personal) - count(descripcion) - count(fecha)
    FROM tarea
    UNION ALL
    SELECT 'log_auditoria_ventas', count(*), min(id_log), max(id_log),
           4 * count(*) - count(id_venta) - count(accion) - count(usuario) - count(fecha_hora)
    FROM log_auditoria_ventas
    UNION ALL
    SELECT 'hecho_rendimiento', 0, NULL, NULL, 0
)
SELECT * FROM stored
