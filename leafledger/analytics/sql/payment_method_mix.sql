SELECT year(fecha_venta)::INTEGER AS anio,
       nullif(trim(strip_accents(lower(metodo_pago)), ' '), '') AS payment_method,
       count(*) AS sale_count, sum(monto)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT id_cliente) AS customers,
       sale_count / sum(sale_count) OVER (PARTITION BY anio) AS share_of_sales
FROM venta
GROUP BY anio, payment_method
