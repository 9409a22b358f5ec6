SELECT id_cosechas, min(id_cosechas) OVER same AS original_id, count(*) OVER same AS copies,
       kilos_cosechados, (SELECT count(*) FROM entrega WHERE id_cosecha = id_cosechas) AS deliveries
FROM cosecha
WINDOW same AS (PARTITION BY id_lote, id_personal, fecha_cosecha, kilos_cosechados)
QUALIFY id_cosechas > original_id
