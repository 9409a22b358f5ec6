-- Every harvest carries its three effects. Thirty steps update month, lot and worker in turn.
WITH RECURSIVE fitted(step, id_lote, id_personal, month, y, by_month, by_lot, by_worker) AS (
    SELECT 0, id_lote, id_personal, month(fecha_cosecha), ln(kilos_cosechados),
           0::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM cosecha
    WHERE id_lote IS NOT NULL AND id_personal IS NOT NULL AND fecha_cosecha IS NOT NULL
      AND kilos_cosechados > 0
    UNION ALL
    SELECT step + 1, id_lote, id_personal, month, y,
           if(step % 3 = 0, avg(y - by_lot - by_worker) OVER (PARTITION BY month), by_month),
           if(step % 3 = 1, avg(y - by_month - by_worker) OVER (PARTITION BY id_lote), by_lot),
           if(step % 3 = 2, avg(y - by_month - by_lot) OVER (PARTITION BY id_personal), by_worker)
    FROM fitted
    WHERE step < 30
)
SELECT id_personal, count(*) AS harvests, exp(any_value(by_worker)) AS skill
FROM fitted
WHERE step = 30
GROUP BY id_personal
