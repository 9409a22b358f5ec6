WITH mean AS (
    SELECT (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) * 0.000001)::DECIMAL(14, 6)
           AS threshold
    FROM (SELECT sum((monto * 100)::BIGINT) AS cents, count(monto) AS n FROM venta)
), lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(monto, ' *[+-]?[0-9]+([.][0-9]+)? *')
                 AND abs(try_cast(monto AS DECIMAL(18, 2))) < 100000000
                THEN try_cast(monto AS DECIMAL(10, 2)) END AS amount
    FROM carga_venta
)
SELECT id_fila, recibido, id_cliente, nombre, amount AS monto, threshold
FROM lines JOIN mean ON amount > threshold LEFT JOIN cliente USING (id_cliente)
