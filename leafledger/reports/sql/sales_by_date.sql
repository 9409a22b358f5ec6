SELECT row_number() OVER (ORDER BY fecha_venta DESC NULLS LAST, id_ventas) AS list_position, *
FROM venta
ORDER BY list_position
