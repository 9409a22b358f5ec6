WITH paused AS (
    SELECT *, fecha_cosecha - lag(fecha_cosecha) OVER (PARTITION BY id_lote ORDER BY fecha_cosecha)
           AS pause
    FROM cosecha WHERE id_lote IS NOT NULL AND fecha_cosecha IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 7) OVER (PARTITION BY id_lote ORDER BY fecha_cosecha)
           AS campaign
    FROM paused
)
SELECT id_lote, campaign::INTEGER AS campaign_no, min(fecha_cosecha) AS first_day,
       max(fecha_cosecha) AS last_day, count(*) AS harvests, count(DISTINCT id_personal) AS workers,
       sum(kilos_cosechados)::BIGINT AS kilos,
       (first_day - lag(last_day) OVER (PARTITION BY id_lote ORDER BY campaign))::INTEGER
       AS rest_days
FROM numbered
GROUP BY id_lote, campaign
