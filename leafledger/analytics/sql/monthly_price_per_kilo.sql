WITH priced AS (
    SELECT id_entrega, fecha_entrega, kilos_entregados, sum(monto) AS amount
    FROM entrega JOIN venta USING (id_entrega)
    WHERE fecha_entrega IS NOT NULL AND kilos_entregados > 0
    GROUP BY ALL
    HAVING count(*) = count(monto)
), months AS (
    SELECT date_trunc('month', fecha_entrega) AS month, count(*) AS deliveries,
           sum(kilos_entregados)::BIGINT AS kilos, sum(amount)::DECIMAL(20, 2) AS revenue,
           revenue::DOUBLE / kilos AS price
    FROM priced GROUP BY month
)
SELECT strftime(this.month, '%Y-%m') AS mes, this.deliveries, this.kilos, this.revenue,
       this.price AS price_per_kilo, this.price / nullif(previous.price, 0) AS ratio_to_previous
FROM months AS this
LEFT JOIN months AS previous ON previous.month = this.month - INTERVAL 1 MONTH
