WITH delivery_lines AS (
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
), new_deliveries AS (
    SELECT coalesce(id_entrega, row_number() OVER (PARTITION BY id_entrega ORDER BY id_fila) + (
               SELECT coalesce(max(id_entrega), 0)
               FROM (SELECT id_entrega FROM entrega UNION ALL SELECT id_entrega FROM carga_entrega)))
    FROM checked_deliveries
    WHERE id_envio NOT IN (SELECT id_envio FROM checked_deliveries WHERE bad)
), outcomes AS (
    SELECT id_envio, CASE
        WHEN bool_or(faulty OR (waiting AND id_entrega NOT IN (FROM new_deliveries))) THEN 'rejected'
        WHEN bool_or(waiting) THEN 'recovered'
        ELSE 'loaded' END AS outcome
    FROM checked_sales GROUP BY id_envio
), numbered AS (
    SELECT *, if(outcome = 'rejected', NULL, row_number() OVER (ORDER BY outcome, id_fila)) AS place
    FROM checked_sales JOIN outcomes USING (id_envio)
)
SELECT id_fila, id_envio, outcome,
       (SELECT coalesce(max(id_ventas), 0) FROM venta) + place AS id_ventas,
       if(place IS NULL, NULL, amount) AS monto,
       (SELECT coalesce(max(id_log), 0) FROM log_auditoria_ventas) + place AS id_log
FROM numbered
