WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(monto, ' *[+-]?[0-9]+([.][0-9]+)? *')
                 AND abs(try_cast(monto AS DECIMAL(18, 2))) < 100000000
                THEN try_cast(monto AS DECIMAL(10, 2)) END AS amount
    FROM carga_venta
), purchases(id_cliente, amount, is_new) AS (
    SELECT id_cliente, monto, false FROM venta
    UNION ALL
    SELECT id_cliente, amount, true FROM lines WHERE monto IS NULL OR amount IS NOT NULL
)
SELECT id_cliente, count(*) FILTER (is_new) AS new_sales, count(*) AS total_compras,
       sum(amount)::DECIMAL(20, 2) AS total_invertido
FROM purchases JOIN cliente USING (id_cliente)
GROUP BY ALL
