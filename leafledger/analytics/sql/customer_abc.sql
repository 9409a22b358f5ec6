WITH spenders AS (
    SELECT id_cliente, sum(monto)::DECIMAL(20, 2) AS total_invertido
    FROM venta JOIN cliente USING (id_cliente)
    GROUP BY ALL HAVING total_invertido > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS spend_rank,
           sum(total_invertido) OVER best_first AS so_far, sum(total_invertido) OVER () AS total
    FROM spenders
    WINDOW best_first AS (ORDER BY total_invertido DESC, id_cliente)
)
SELECT id_cliente, total_invertido, spend_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - total_invertido) * 100 < total * 80 THEN 'A'
            WHEN (so_far - total_invertido) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
