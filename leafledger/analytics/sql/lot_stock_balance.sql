WITH movements(id_lote, fecha, incoming, outgoing) AS (
    SELECT id_lote, fecha_cosecha, kilos_cosechados, 0 FROM cosecha
    UNION ALL
    SELECT id_lote, fecha_entrega, 0, kilos_entregados
    FROM entrega JOIN cosecha ON id_cosechas = id_cosecha
)
SELECT id_lote, fecha, sum(incoming)::BIGINT AS kilos_in, sum(outgoing)::BIGINT AS kilos_out,
       sum(kilos_in - kilos_out) OVER (PARTITION BY id_lote ORDER BY fecha)::BIGINT AS balance
FROM movements
WHERE COLUMNS(*) IS NOT NULL
GROUP BY id_lote, fecha
