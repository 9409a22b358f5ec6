WITH centred AS (
    SELECT id_cosechas, id_lote, month(fecha_cosecha) BETWEEN 3 AND 5 AS peak, kilos_cosechados,
           median(kilos_cosechados::DOUBLE) OVER (PARTITION BY id_lote, peak) AS median_kilos
    FROM cosecha
    WHERE id_lote IS NOT NULL AND fecha_cosecha IS NOT NULL AND kilos_cosechados IS NOT NULL
)
SELECT *, median(abs(kilos_cosechados - median_kilos)) OVER (PARTITION BY id_lote, peak)
       AS median_deviation
FROM centred
QUALIFY median_deviation > 0 AND abs(kilos_cosechados - median_kilos) > 6 * median_deviation
