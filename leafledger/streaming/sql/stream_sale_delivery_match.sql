SELECT DISTINCT sale.id_fila AS sale_line, delivery.id_fila AS delivery_line, id_entrega,
       sale.recibido AS sale_received, delivery.recibido AS delivery_received,
       sale.recibido < delivery.recibido AS sale_came_first
FROM carga_venta AS sale JOIN carga_entrega AS delivery USING (id_entrega)
WHERE sale.recibido BETWEEN delivery.recibido - INTERVAL 720 HOURS
                        AND delivery.recibido + INTERVAL 720 HOURS
