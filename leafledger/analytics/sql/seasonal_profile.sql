WITH months AS (
    SELECT id_lote, month(fecha_cosecha) AS month, sum(kilos_cosechados)::BIGINT AS total
    FROM cosecha
    WHERE id_lote IS NOT NULL AND fecha_cosecha IS NOT NULL AND kilos_cosechados IS NOT NULL
    GROUP BY ALL
), profiles AS (
    SELECT id_lote, [coalesce(totals[m], 0) FOR m IN range(1, 13)] AS kilos
    FROM (SELECT id_lote, map(list(month), list(total)) AS totals FROM months GROUP BY id_lote)
)
SELECT id_lote,
       kilos[1] AS kilos_01, kilos[2] AS kilos_02, kilos[3] AS kilos_03,
       kilos[4] AS kilos_04, kilos[5] AS kilos_05, kilos[6] AS kilos_06,
       kilos[7] AS kilos_07, kilos[8] AS kilos_08, kilos[9] AS kilos_09,
       kilos[10] AS kilos_10, kilos[11] AS kilos_11, kilos[12] AS kilos_12,
       list_position(kilos, list_max(kilos))::INTEGER AS best_month,
       if(list_sum(kilos) > 0, list_sum(kilos[3:5]) / list_sum(kilos), NULL) AS peak_share
FROM profiles
