WITH weighed AS (
    SELECT id_cosechas, id_lote, fecha_cosecha, kilos_cosechados, sum(kilos_entregados) AS arrived
    FROM cosecha JOIN entrega ON id_cosechas = id_cosecha
    WHERE id_lote IS NOT NULL AND kilos_cosechados > 0
    GROUP BY ALL
    HAVING count(*) = count(kilos_entregados)
)
SELECT id_lote, year(fecha_cosecha)::INTEGER AS anio, count(*) AS harvests,
       sum(kilos_cosechados)::BIGINT AS kilos_harvested, sum(arrived)::BIGINT AS kilos_delivered,
       kilos_harvested - kilos_delivered AS kilos_lost, kilos_lost / kilos_harvested AS loss_share
FROM weighed
GROUP BY id_lote, anio
