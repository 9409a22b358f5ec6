WITH named(table_name, column_name, row_id, missing_key) AS (
    SELECT 'cosecha', 'id_lote', id_cosechas, id_lote FROM cosecha
    UNION SELECT 'cosecha', 'id_personal', id_cosechas, id_personal FROM cosecha
    UNION SELECT 'carga_cosecha', 'id_lote', id_fila, id_lote FROM carga_cosecha
    UNION SELECT 'carga_cosecha', 'id_personal', id_fila, id_personal FROM carga_cosecha
    UNION SELECT 'entrega', 'id_cosecha', id_entrega, id_cosecha FROM entrega
    UNION SELECT 'carga_entrega', 'id_cosecha', id_fila, id_cosecha FROM carga_entrega
    UNION SELECT 'venta', 'id_entrega', id_ventas, id_entrega FROM venta
    UNION SELECT 'venta', 'id_cliente', id_ventas, id_cliente FROM venta
    UNION SELECT 'carga_venta', 'id_entrega', id_fila, id_entrega FROM carga_venta
    UNION SELECT 'carga_venta', 'id_cliente', id_fila, id_cliente FROM carga_venta
    UNION SELECT 'tarea', 'id_lote', id_tarea, id_lote FROM tarea
    UNION SELECT 'tarea', 'id_personal', id_tarea, id_personal FROM tarea
    UNION SELECT 'carga_tarea', 'id_lote', id_fila, id_lote FROM carga_tarea
    UNION SELECT 'carga_tarea', 'id_personal', id_fila, id_personal FROM carga_tarea
), parents(column_name, missing_key) AS (
    SELECT 'id_lote', id_lote FROM lote
    UNION SELECT 'id_personal', id_personal FROM persona
    UNION SELECT 'id_cliente', id_cliente FROM cliente
    UNION SELECT 'id_cosecha', id_cosechas FROM cosecha
    UNION SELECT 'id_entrega', id_entrega FROM entrega
)
SELECT * FROM named ANTI JOIN parents USING (column_name, missing_key)
WHERE missing_key IS NOT NULL
