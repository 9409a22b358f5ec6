WITH mean AS (
    SELECT (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) * 0.000001)::DECIMAL(14, 6)
           AS threshold
    FROM (SELECT sum((monto * 100)::BIGINT) AS cents, count(monto) AS n FROM venta)
), totals(view_name, row_count, total) AS (
    SELECT 'vw_produccion_por_lote', count(DISTINCT id_lote), sum(kilos_cosechados)::BIGINT
    FROM cosecha JOIN lote USING (id_lote)
    UNION ALL
    SELECT 'vw_ranking_cosecheros', count(DISTINCT id_personal), sum(kilos_cosechados)::BIGINT
    FROM cosecha JOIN persona USING (id_personal)
    UNION ALL
    SELECT 'vw_detalle_cosecha_completo', count(*), sum(kilos_cosechados)::BIGINT
    FROM cosecha JOIN lote USING (id_lote) JOIN persona USING (id_personal)
    UNION ALL
    SELECT 'vw_resumen_ventas_cliente', count(DISTINCT id_cliente), sum(monto)
    FROM venta JOIN cliente USING (id_cliente)
    UNION ALL
    SELECT 'vw_ventas_vip', count(*), sum(monto)
    FROM venta WHERE monto > (SELECT threshold FROM mean)
)
SELECT view_name, row_count, total::DECIMAL(30, 2) AS total FROM totals
