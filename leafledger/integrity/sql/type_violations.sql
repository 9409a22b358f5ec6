WITH sent(table_name, id_fila, column_name, raw_value) AS (
    SELECT 'carga_cosecha', id_fila, 'fecha_cosecha', fecha_cosecha FROM carga_cosecha
    UNION SELECT 'carga_cosecha', id_fila, 'kilos_cosechados', kilos_cosechados FROM carga_cosecha
    UNION SELECT 'carga_entrega', id_fila, 'fecha_entrega', fecha_entrega FROM carga_entrega
    UNION SELECT 'carga_entrega', id_fila, 'kilos_entregados', kilos_entregados FROM carga_entrega
    UNION SELECT 'carga_venta', id_fila, 'usuario', usuario FROM carga_venta
    UNION SELECT 'carga_venta', id_fila, 'fecha_venta', fecha_venta FROM carga_venta
    UNION SELECT 'carga_venta', id_fila, 'monto', monto FROM carga_venta
    UNION SELECT 'carga_venta', id_fila, 'metodo_pago', metodo_pago FROM carga_venta
    UNION SELECT 'carga_tarea', id_fila, 'descripcion', descripcion FROM carga_tarea
    UNION SELECT 'carga_tarea', id_fila, 'fecha', fecha FROM carga_tarea
)
SELECT *, CASE
    WHEN column_name LIKE 'fecha%' THEN CASE
        WHEN NOT regexp_full_match(raw_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          OR trim(raw_value) < '0001'
          OR try_cast(trim(raw_value) AS DATE) IS NULL THEN 'bad_date' END
    WHEN column_name LIKE 'kilos%' THEN CASE
        WHEN NOT regexp_full_match(raw_value, ' *[+-]?[0-9]+ *') THEN 'bad_number'
        WHEN try_cast(raw_value AS INTEGER) IS NULL THEN 'out_of_range' END
    WHEN column_name = 'monto' THEN CASE
        WHEN NOT regexp_full_match(raw_value, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN 'bad_number'
        WHEN coalesce(abs(try_cast(raw_value AS DECIMAL(18, 2))) >= 100000000, true)
        THEN 'out_of_range' END
    WHEN length(raw_value) > 50 THEN 'too_long' END AS reason
FROM sent
WHERE raw_value IS NOT NULL AND reason IS NOT NULL
