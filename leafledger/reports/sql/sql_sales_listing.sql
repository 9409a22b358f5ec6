SELECT 'monto' AS sort_argument,
       row_number() OVER (ORDER BY monto DESC NULLS LAST, id_ventas) AS list_position, *
FROM venta
UNION ALL
SELECT 'FECHA', row_number() OVER (ORDER BY fecha_venta DESC NULLS LAST, id_ventas), * FROM venta
UNION ALL
SELECT 'otro', NULL, * FROM venta
UNION ALL
SELECT NULL, NULL, * FROM venta
