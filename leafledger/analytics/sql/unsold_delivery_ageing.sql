SELECT id_lote,
       CASE WHEN fecha_entrega IS NULL THEN 'undated'
            WHEN DATE '2026-02-28' - fecha_entrega <= 30 THEN 'up_to_30'
            WHEN DATE '2026-02-28' - fecha_entrega <= 90 THEN '31_to_90'
            WHEN DATE '2026-02-28' - fecha_entrega <= 365 THEN '91_to_365'
            ELSE 'over_365' END AS age_band,
       count(*) AS deliveries, sum(kilos_entregados)::BIGINT AS kilos,
       min(fecha_entrega) AS oldest_delivery
FROM entrega ANTI JOIN venta USING (id_entrega) LEFT JOIN cosecha ON id_cosechas = id_cosecha
GROUP BY ALL
