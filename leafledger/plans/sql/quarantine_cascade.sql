WITH RECURSIVE records(table_name, row_id, fault, parent_tables, parent_ids) AS (
    SELECT 'cosecha', id_cosechas, if(fecha_cosecha > DATE '2026-02-28', 'future_date', NULL),
           ['lote', 'persona'], [id_lote, id_personal] FROM cosecha
    UNION ALL SELECT 'lote', id_lote,
        if(length(nombre_lote) > 30 OR length(ubicacion) > 50, 'too_long', NULL), [], [] FROM lote
    UNION ALL SELECT 'persona', id_personal, CASE
        WHEN length(nombre_completo) > 50 OR length(rol) > 50 OR length(estado) > 20 THEN 'too_long'
        WHEN coalesce(rtrim(strip_accents(lower(rol)), ' '), '')
            NOT IN ('capataz', 'cosechero', 'administrativo', 'encargado') THEN 'bad_role' END,
        [], [] FROM persona
    UNION ALL SELECT 'cliente', id_cliente, if(length(nombre) > 70, 'too_long', NULL), [], []
        FROM cliente
    UNION ALL SELECT 'entrega', id_entrega, NULL, ['cosecha'], [id_cosecha] FROM entrega
    UNION ALL SELECT 'venta', id_ventas, if(length(metodo_pago) > 50, 'too_long', NULL),
        ['entrega', 'cliente'], [id_entrega, id_cliente] FROM venta
    UNION ALL SELECT 'tarea', id_tarea, if(length(descripcion) > 50, 'too_long', NULL),
        ['lote', 'persona'], [id_lote, id_personal] FROM tarea
), links AS (
    FROM (SELECT table_name AS child_table, row_id AS child_id, unnest(parent_tables) AS table_name,
                 unnest(parent_ids) AS row_id, generate_subscripts(parent_ids, 1) AS place
          FROM records)
    WHERE row_id IS NOT NULL
), dangling AS (
    SELECT DISTINCT child_table AS table_name, child_id AS row_id, 'missing_parent' AS missing
    FROM links ANTI JOIN records USING (table_name, row_id)
), blamed(table_name, row_id, reason, root_table, root_id, route) AS (
    SELECT table_name, row_id, coalesce(fault, missing), table_name, row_id, ''
    FROM records LEFT JOIN dangling USING (table_name, row_id)
    WHERE coalesce(fault, missing) IS NOT NULL
    UNION ALL
    SELECT child_table, child_id, 'parent_refused', root_table, root_id, place || route
    FROM blamed JOIN links USING (table_name, row_id)
)
SELECT table_name, row_id, reason, root_table, root_id
FROM blamed
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY route) = 1
