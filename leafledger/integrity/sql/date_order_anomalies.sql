WITH pairs(rule_name, row_id, parent_id, days) AS (
    SELECT 'harvest_before_planting', id_cosechas, id_lote, fecha_plantacion - fecha_cosecha
    FROM cosecha JOIN lote USING (id_lote)
    UNION ALL
    SELECT 'harvest_before_hiring', id_cosechas, id_personal, fecha_inicio - fecha_cosecha
    FROM cosecha JOIN persona USING (id_personal)
    UNION ALL
    SELECT 'delivery_before_harvest', id_entrega, id_cosecha, fecha_cosecha - fecha_entrega
    FROM entrega JOIN cosecha ON id_cosechas = id_cosecha
    UNION ALL
    SELECT 'sale_before_delivery', id_ventas, id_entrega, fecha_entrega - fecha_venta
    FROM venta JOIN entrega USING (id_entrega)
)
SELECT rule_name, row_id, parent_id, days::INTEGER AS days_early FROM pairs WHERE days > 0
