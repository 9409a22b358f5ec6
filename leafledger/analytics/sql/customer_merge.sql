WITH RECURSIVE named AS (
    SELECT id_cliente,
           regexp_replace(nullif(trim(strip_accents(lower(nombre)), ' '), ''), ' +', ' ', 'g')
           AS name
    FROM cliente
), candidates AS (
    -- levenshtein counts bytes, of which one code point has up to four.
    SELECT one.id_cliente AS a, other.id_cliente AS b, one.name AS x, other.name AS y
    FROM named AS one JOIN named AS other
        ON abs(length(one.name) - length(other.name)) <= 1
    WHERE levenshtein(one.name, other.name) <= 4
), links AS (
    SELECT DISTINCT a, b
    FROM (SELECT *, unnest(range(length(x) + 1)) AS cut FROM candidates)
    WHERE x[:cut] = y[:cut]
      AND (x[cut + 2:] IN (y[cut + 1:], y[cut + 2:]) OR x[cut + 1:] = y[cut + 2:])
), reached(id_cliente, other) AS (
    SELECT id_cliente, id_cliente FROM cliente
    UNION
    SELECT id_cliente, b FROM reached JOIN links ON a = other
), members AS (
    SELECT id_cliente, min(other) AS master_id, count(*) AS group_size FROM reached GROUP BY ALL
), firms AS (
    SELECT master_id, count(id_ventas) AS group_sales, sum(monto)::DECIMAL(20, 2) AS group_spend
    FROM members LEFT JOIN venta USING (id_cliente) GROUP BY ALL
)
SELECT id_cliente, master_id, group_size, group_sales, group_spend
FROM members JOIN firms USING (master_id)
