WITH arrived AS (
    SELECT id_cosecha AS id_cosechas, count(*) AS loads, sum(kilos_entregados)::BIGINT AS kilos
    FROM entrega GROUP BY ALL
), sold AS (
    SELECT id_cosecha AS id_cosechas, count(*) AS sales, sum(monto)::DECIMAL(20, 2) AS revenue
    FROM venta JOIN entrega USING (id_entrega) GROUP BY ALL
)
SELECT id_cosechas, kilos_cosechados, coalesce(loads, 0) AS deliveries, kilos AS kilos_delivered,
       kilos_cosechados - kilos AS kilos_missing, coalesce(sales, 0) AS sale_count, revenue,
       CASE WHEN deliveries = 0 THEN 'undelivered'
            WHEN kilos_missing IS NULL THEN 'unknown'
            WHEN kilos_missing > 0 THEN 'short'
            WHEN kilos_missing < 0 THEN 'over'
            ELSE 'balanced' END AS status
FROM cosecha LEFT JOIN arrived USING (id_cosechas) LEFT JOIN sold USING (id_cosechas)
