SELECT any_value(nombre) AS nombre, count(*) AS total_compras,
       sum(monto)::DECIMAL(20, 2) AS total_invertido
FROM venta JOIN cliente USING (id_cliente)
GROUP BY id_cliente
