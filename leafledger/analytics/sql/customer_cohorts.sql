WITH dated AS (
    SELECT *, date_trunc('month', min(fecha_venta) OVER (PARTITION BY id_cliente)) AS first_month
    FROM venta WHERE id_cliente IS NOT NULL AND fecha_venta IS NOT NULL
), sizes AS (
    SELECT first_month, count(DISTINCT id_cliente) AS cohort_size FROM dated GROUP BY ALL
)
SELECT strftime(first_month, '%Y-%m') AS cohort,
       date_diff('month', first_month, fecha_venta)::INTEGER AS months_since, cohort_size,
       count(DISTINCT id_cliente) AS active_customers, active_customers / cohort_size AS retention,
       sum(monto)::DECIMAL(20, 2) AS revenue
FROM dated JOIN sizes USING (first_month)
GROUP BY cohort, months_since, cohort_size
