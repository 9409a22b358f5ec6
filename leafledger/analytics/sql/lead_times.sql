WITH months AS (
    SELECT strftime(fecha_cosecha, '%Y-%m') AS mes, count(*) AS n,
           avg(fecha_entrega - fecha_cosecha) AS mean_days_to_delivery,
           list_sort(list((fecha_venta - fecha_cosecha)::INTEGER)) AS days
    FROM venta
    JOIN entrega USING (id_entrega)
    JOIN cosecha ON id_cosechas = id_cosecha
    WHERE fecha_venta IS NOT NULL AND fecha_entrega IS NOT NULL AND fecha_cosecha IS NOT NULL
    GROUP BY mes
)
SELECT mes, n AS sale_count, mean_days_to_delivery, days[(n + 1) // 2] AS median_days_to_sale,
       days[(9 * n + 9) // 10] AS p90_days_to_sale, days[n] AS max_days_to_sale
FROM months
