SELECT id_ventas, id_entrega, id_cliente, fecha_venta, monto, metodo_pago FROM venta
