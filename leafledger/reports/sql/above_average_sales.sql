WITH mean AS (
    SELECT (sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) * 0.000001)::DECIMAL(14, 6)
           AS threshold
    FROM (SELECT sum((monto * 100)::BIGINT) AS cents, count(monto) AS n FROM venta)
)
SELECT * FROM venta WHERE monto > (SELECT threshold FROM mean)
