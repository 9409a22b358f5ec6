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
), delivery_lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_entrega, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_entrega) >= '0001'
                THEN try_cast(trim(fecha_entrega) AS DATE) END AS day,
           CASE WHEN regexp_full_match(kilos_entregados, ' *[+-]?[0-9]+ *')
                THEN try_cast(kilos_entregados AS INTEGER) END AS kilos
    FROM carga_entrega
), checked_deliveries AS (
    SELECT *, coalesce(
           (id_cosecha IS NOT NULL AND id_cosecha NOT IN (SELECT id_cosechas FROM cosecha))
           OR (fecha_entrega IS NOT NULL AND day IS NULL)
           OR (kilos_entregados IS NOT NULL AND kilos IS NULL)
           OR id_entrega IN (SELECT id_entrega FROM entrega)
           OR (id_entrega IS NOT NULL AND id_fila > min(id_fila) OVER (PARTITION BY id_entrega)),
           false) AS bad
    FROM delivery_lines
), sale_lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_venta, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_venta) >= '0001'
                THEN try_cast(trim(fecha_venta) AS DATE) END AS day,
           CASE WHEN regexp_full_match(monto, ' *[+-]?[0-9]+([.][0-9]+)? *')
                 AND abs(try_cast(monto AS DECIMAL(18, 2))) < 100000000
                THEN try_cast(monto AS DECIMAL(10, 2)) END AS amount
    FROM carga_venta
), checked_sales AS (
    SELECT *, coalesce(
           (id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM cliente))
           OR length(metodo_pago) > 50
           OR length(usuario) > 50
           OR (fecha_venta IS NOT NULL AND day IS NULL)
           OR (monto IS NOT NULL AND amount IS NULL), false) AS faulty,
           id_entrega IS NOT NULL AND id_entrega NOT IN (SELECT id_entrega FROM entrega) AS waiting
    FROM sale_lines
), harvest_lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_cosecha, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_cosecha) >= '0001'
                THEN try_cast(trim(fecha_cosecha) AS DATE) END AS day,
           CASE WHEN regexp_full_match(kilos_cosechados, ' *[+-]?[0-9]+ *')
                THEN try_cast(kilos_cosechados AS INTEGER) END AS kilos
    FROM carga_cosecha
), judged(source_table, target_table, id_envio, id_fila, bad) AS (
    SELECT 'carga_cosecha', 'cosecha', id_envio, id_fila,
           (id_lote IS NOT NULL AND id_lote NOT IN (SELECT id_lote FROM lote))
           OR (id_personal IS NOT NULL AND id_personal NOT IN (SELECT id_personal FROM persona))
           OR (fecha_cosecha IS NOT NULL AND day IS NULL)
           OR day > recibido::DATE
           OR (kilos_cosechados IS NOT NULL AND kilos IS NULL)
    FROM harvest_lines
    UNION ALL SELECT 'carga_entrega', 'entrega', id_envio, id_fila, bad FROM checked_deliveries
    UNION ALL SELECT 'carga_venta', 'venta', id_envio, id_fila, faulty OR waiting FROM checked_sales
    UNION ALL
    SELECT 'insercion', tabla, id_envio, id_fila, own_fault IS NOT NULL OR taken OR id_fila IN (
        SELECT needs.id_fila
        FROM needs ANTI JOIN passes ON pass = 4 AND passes.tabla = needs.tabla AND stored_key = key)
    FROM claims
), runs AS (
    SELECT source_table, id_fila, min(fecha_corrida) AS run
    FROM llegada, LATERAL (VALUES
        ('carga_cosecha', fila_cosecha), ('carga_entrega', fila_entrega),
        ('carga_venta', fila_venta), ('insercion', fila_insercion)) AS named(source_table, id_fila)
    WHERE fecha_corrida IS NOT NULL
    GROUP BY ALL
), arrived AS (
    SELECT *, min(if(bad, run, NULL)) OVER (PARTITION BY source_table, target_table, id_envio) AS bad_run
    FROM judged JOIN runs USING (source_table, id_fila)
)
SELECT source_table, target_table, id_envio, min(run) AS first_run, bad_run,
       min(id_fila) FILTER (bad AND run = bad_run) AS bad_line,
       count(*) FILTER (run < bad_run) AS lines_stored,
       count(*) FILTER (run >= bad_run) AS lines_refused
FROM arrived
GROUP BY source_table, target_table, id_envio, bad_run
HAVING lines_stored > 0
