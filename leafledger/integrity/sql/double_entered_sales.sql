WITH surplus AS (
    SELECT * EXCLUDE (id_ventas) FROM venta
    EXCEPT ALL
    SELECT DISTINCT * EXCLUDE (id_ventas) FROM venta
)
SELECT id_cliente, year(fecha_venta)::INTEGER AS anio, count(*) AS surplus_sales,
       sum(monto)::DECIMAL(20, 2) AS overstated_amount
FROM surplus
GROUP BY ALL
