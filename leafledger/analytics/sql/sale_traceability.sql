SELECT id_ventas, fecha_venta, monto, nombre AS nombre_cliente, fecha_entrega, id_cosechas,
       fecha_cosecha, nombre_lote, ubicacion, nombre_completo AS nombre_cosechero,
       cliente.id_cliente IS NOT NULL AND lote.id_lote IS NOT NULL
       AND persona.id_personal IS NOT NULL AS fully_traced
FROM venta
LEFT JOIN cliente ON cliente.id_cliente = venta.id_cliente
LEFT JOIN entrega ON entrega.id_entrega = venta.id_entrega
LEFT JOIN cosecha ON id_cosechas = id_cosecha
LEFT JOIN lote ON lote.id_lote = cosecha.id_lote
LEFT JOIN persona ON persona.id_personal = cosecha.id_personal
