WITH sold AS (
    SELECT * FROM venta
    JOIN entrega USING (id_entrega)
    JOIN cosecha ON id_cosechas = id_cosecha
    JOIN lote USING (id_lote)
), weights AS (
    SELECT id_lote, sum(kilos_cosechados)::BIGINT AS kilos
    FROM cosecha WHERE id_cosechas IN (SELECT id_cosechas FROM sold)
    GROUP BY id_lote
), earliest AS (
    SELECT *, sum(monto) OVER (PARTITION BY id_lote)::DECIMAL(20, 2) AS total_monto_venta
    FROM sold
    QUALIFY row_number() OVER (PARTITION BY id_lote ORDER BY fecha_venta NULLS LAST, id_ventas) = 1
)
SELECT row_number() OVER (ORDER BY id_lote) AS id_hecho, id_lote, id_cliente, id_personal,
       fecha_venta AS fecha_proceso, kilos AS total_kilos_cosechados, total_monto_venta,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS rendimiento_por_hectarea
FROM earliest JOIN weights USING (id_lote)
