WITH entities(table_name, entity_id, entity_name) AS (
    SELECT 'lote', id_lote, nombre_lote FROM lote
    UNION ALL SELECT 'persona', id_personal, nombre_completo FROM persona
    UNION ALL SELECT 'cliente', id_cliente, nombre FROM cliente
), records(table_name, entity_id, record_id, day) AS (
    SELECT 'lote', id_lote, id_cosechas, fecha_cosecha FROM cosecha
    UNION ALL SELECT 'persona', id_personal, id_cosechas, fecha_cosecha FROM cosecha
    UNION ALL SELECT 'persona', id_personal, id_tarea, fecha FROM tarea
    UNION ALL SELECT 'cliente', id_cliente, id_ventas, fecha_venta FROM venta
)
SELECT table_name, entity_id, entity_name, count(record_id) AS record_count,
       max(day) FILTER (day <= DATE '2026-02-28') AS last_active
FROM entities LEFT JOIN records USING (table_name, entity_id)
GROUP BY ALL
HAVING count(*) FILTER (day BETWEEN DATE '2025-03-01' AND DATE '2026-02-28') = 0
