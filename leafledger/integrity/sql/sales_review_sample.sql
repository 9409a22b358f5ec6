WITH running AS (
    SELECT id_ventas, monto, sum(monto) OVER (ORDER BY id_ventas)::DECIMAL(24, 2) AS running_amount
    FROM venta WHERE monto > 0
)
SELECT *,
       (((running_amount + 25000000) * 100)::HUGEINT // 5000000000
        - ((running_amount - monto + 25000000) * 100)::HUGEINT // 5000000000)::INTEGER AS hits,
       EXISTS (FROM log_auditoria_ventas WHERE id_venta = id_ventas AND accion = 'INSERT') AS logged
FROM running
WHERE hits > 0
