-- Each pass takes the rows that the one before stored as parents. References are four deep.
WITH RECURSIVE held(tabla, key) AS (
    SELECT 'lote', id_lote FROM lote
    UNION ALL SELECT 'persona', id_personal FROM persona
    UNION ALL SELECT 'cliente', id_cliente FROM cliente
    UNION ALL SELECT 'cosecha', id_cosechas FROM cosecha
    UNION ALL SELECT 'entrega', id_entrega FROM entrega
    UNION ALL SELECT 'venta', id_ventas FROM venta
    UNION ALL SELECT 'tarea', id_tarea FROM tarea
    UNION ALL SELECT 'log_auditoria_ventas', id_log FROM log_auditoria_ventas
), lines AS (
    SELECT DISTINCT id_fila, id_envio, tabla, own_key, parent_tables, parent_keys, CASE
        WHEN target IS NULL THEN '42S02'
        WHEN too_long THEN '22001'
        WHEN tabla = 'persona' AND rtrim(strip_accents(lower(rol)), ' ')
            NOT IN ('capataz', 'cosechero', 'administrativo', 'encargado') THEN '01000'
        WHEN tabla = 'cosecha' AND fecha_cosecha > recibido::DATE THEN '45000'
        WHEN tabla = 'persona' AND rol IS NULL THEN '23000' END AS own_fault
    FROM insercion LEFT JOIN LATERAL (VALUES
        ('lote', id_lote, length(nombre_lote) > 30 OR length(ubicacion) > 50, [], []),
        ('persona', id_personal,
         length(nombre_completo) > 50 OR length(rol) > 50 OR length(estado) > 20, [], []),
        ('cliente', id_cliente, length(nombre) > 70, [], []),
        ('cosecha', id_cosechas, false, ['lote', 'persona'], [id_lote, id_personal]),
        ('entrega', id_entrega, false, ['cosecha'], [id_cosecha]),
        ('venta', id_ventas, length(metodo_pago) > 50 OR length(usuario) > 50,
         ['entrega', 'cliente'], [id_entrega, id_cliente]),
        ('tarea', id_tarea, length(descripcion) > 50, ['lote', 'persona'], [id_lote, id_personal]),
        ('log_auditoria_ventas', id_log, length(accion) > 20 OR length(usuario) > 50, [], []),
        ('hecho_rendimiento', id_hecho, false,
         ['lote', 'cliente', 'persona'], [id_lote, id_cliente, id_personal])
    ) AS rules(target, own_key, too_long, parent_tables, parent_keys) ON target = tabla
), largest AS (
    SELECT tabla, coalesce(max(key), 0) AS last_key
    FROM (FROM held UNION ALL SELECT tabla, own_key FROM lines)
    GROUP BY tabla
), claims AS (
    SELECT lines.*, last_key, own_key IS NOT NULL AND (held.key IS NOT NULL
        OR id_fila > min(id_fila) OVER (PARTITION BY lines.tabla, own_key)) AS taken
    FROM lines JOIN largest USING (tabla)
    LEFT JOIN held ON held.tabla = lines.tabla AND held.key = own_key
), needs AS (
    FROM (SELECT id_fila, unnest(parent_tables) AS tabla, unnest(parent_keys) AS key FROM lines)
    ANTI JOIN held USING (tabla, key)
    WHERE key IS NOT NULL
), passes(pass, id_fila, tabla, sqlstate, stored_key) AS (
    SELECT 0, id_fila, tabla, '', NULL::BIGINT FROM lines
    UNION ALL
    SELECT pass + 1, id_fila, tabla, state, CASE WHEN state = '00000' THEN coalesce(own_key,
        last_key + row_number() OVER (PARTITION BY tabla, state, own_key ORDER BY id_fila)) END
    FROM (
        SELECT claims.*, pass, coalesce(arg_min(
            coalesce(own_fault, if(taken OR orphans.id_fila IS NOT NULL, '23000', NULL)),
            claims.id_fila) OVER (PARTITION BY claims.tabla, id_envio), '00000') AS state
        FROM claims JOIN passes USING (id_fila)
        LEFT JOIN (
            SELECT DISTINCT needs.id_fila
            FROM needs ANTI JOIN passes ON passes.tabla = needs.tabla AND stored_key = key
        ) AS orphans ON orphans.id_fila = claims.id_fila
        WHERE pass < 4)
)
SELECT id_fila, tabla, sqlstate, stored_key FROM passes WHERE pass = 4
