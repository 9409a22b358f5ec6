WITH activities AS (
    SELECT *, fecha_cosecha AS fecha FROM cosecha UNION ALL BY NAME SELECT * FROM tarea
)
SELECT id_personal, strftime(fecha, '%Y-%m') AS mes, count(id_cosechas) AS harvests,
       count(id_tarea) AS tasks, count(DISTINCT fecha) AS days_worked,
       count(DISTINCT id_lote) AS lots, sum(kilos_cosechados)::BIGINT AS kilos
FROM activities JOIN persona USING (id_personal)
WHERE fecha <= DATE '2026-02-28'
GROUP BY ALL
