WITH lots AS (SELECT *, row_number() OVER (ORDER BY id_lote) AS new_key FROM lote),
     workers AS (SELECT *, row_number() OVER (ORDER BY id_personal) AS new_key FROM persona),
     customers AS (SELECT *, row_number() OVER (ORDER BY id_cliente) AS new_key FROM cliente),
     harvests AS (SELECT *, row_number() OVER (ORDER BY id_cosechas) AS new_key FROM cosecha),
     deliveries AS (SELECT *, row_number() OVER (ORDER BY id_entrega) AS new_key FROM entrega)
SELECT id_ventas AS old_id_ventas, row_number() OVER (ORDER BY id_ventas) AS id_ventas,
       deliveries.new_key AS id_entrega, customers.new_key AS id_cliente,
       harvests.new_key AS id_cosecha, lots.new_key AS id_lote, workers.new_key AS id_personal
FROM venta
LEFT JOIN customers USING (id_cliente)
LEFT JOIN deliveries USING (id_entrega)
LEFT JOIN harvests ON id_cosechas = deliveries.id_cosecha
LEFT JOIN lots USING (id_lote)
LEFT JOIN workers USING (id_personal)
