WITH sold AS (
    SELECT * FROM venta
    JOIN entrega USING (id_entrega)
    JOIN cosecha ON id_cosechas = id_cosecha
    JOIN lote USING (id_lote)
), weights AS (
    SELECT id_lote, sum(kilos_cosechados)::BIGINT AS kilos
    FROM cosecha WHERE id_cosechas IN (SELECT id_cosechas FROM sold)
    GROUP BY id_lote
), lots AS (
    SELECT id_lote, hectareas, min(fecha_venta) AS fecha_proceso,
           sum(monto)::DECIMAL(20, 2) AS total_monto_venta,
           CASE count(*) FILTER (fecha_venta >= DATE '2024-01-01')
               WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS action
    FROM sold
    GROUP BY id_lote, hectareas
)
SELECT row_number() OVER (ORDER BY action = 'inserted', id_lote) AS id_hecho, id_lote, action,
       fecha_proceso, kilos AS total_kilos_cosechados, total_monto_venta,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS rendimiento_por_hectarea
FROM lots JOIN weights USING (id_lote)
