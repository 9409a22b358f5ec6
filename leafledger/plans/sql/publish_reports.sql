WITH totals(report, row_count, total) AS (
    SELECT 'production_by_lot', count(DISTINCT id_lote), sum(kilos_cosechados)::BIGINT
    FROM cosecha JOIN lote USING (id_lote)
    UNION ALL
    SELECT 'harvester_ranking', count(DISTINCT id_personal), sum(kilos_cosechados)::BIGINT
    FROM cosecha JOIN persona USING (id_personal)
    UNION ALL
    SELECT 'sales_by_amount', count(*), sum(monto) FROM venta
    UNION ALL
    SELECT 'tenure_report', count(*), NULL FROM persona
    UNION ALL
    SELECT 'monthly_harvest', count(DISTINCT coalesce(strftime(fecha_cosecha, '%Y-%m'), '')),
           sum(kilos_cosechados)::BIGINT
    FROM cosecha
    UNION ALL
    SELECT 'yearly_harvest', count(DISTINCT coalesce(strftime(fecha_cosecha, '%Y'), '')),
           sum(kilos_cosechados)::BIGINT
    FROM cosecha
)
SELECT report, row_count, total::DECIMAL(30, 2) AS total FROM totals
