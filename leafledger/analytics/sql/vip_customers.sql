WITH mean AS (
    SELECT (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) * 0.000001)::DECIMAL(14, 6)
           AS threshold
    FROM (SELECT sum((monto * 100)::BIGINT) AS cents, count(monto) AS n FROM venta)
), marked AS (
    SELECT *, monto > (SELECT threshold FROM mean) AS vip FROM venta
)
SELECT id_cliente, nombre, count(*) FILTER (vip) AS vip_sales,
       (sum(monto) FILTER (vip))::DECIMAL(20, 2) AS vip_amount,
       max(fecha_venta) FILTER (vip) AS last_vip_date,
       count(*) AS total_compras, sum(monto)::DECIMAL(20, 2) AS total_invertido
FROM marked JOIN cliente USING (id_cliente)
GROUP BY ALL
HAVING vip_sales > 0
