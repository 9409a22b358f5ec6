WITH totals AS (
    SELECT id_lote, date_trunc('month', fecha_cosecha) AS month, sum(kilos_cosechados) AS total
    FROM cosecha WHERE id_lote IS NOT NULL AND fecha_cosecha IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT id_lote, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM totals GROUP BY id_lote
)
SELECT id_lote, strftime(month, '%Y-%m') AS mes, coalesce(total, 0)::BIGINT AS kilos,
       sum(kilos) OVER (series ROWS 11 PRECEDING)::BIGINT AS kilos_12_months,
       lag(kilos, 12) OVER series AS kilos_year_before
FROM calendar LEFT JOIN totals USING (id_lote, month)
WINDOW series AS (PARTITION BY id_lote ORDER BY month)
