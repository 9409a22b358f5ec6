WITH located AS (
    SELECT id_lote, strip_accents(lower(ubicacion)) AS place,
           nullif(trim(split_part(place, ',', 1), ' '), '') AS town,
           nullif(trim(regexp_extract(place, '(?s),(.*)', 1), ' '), '') AS province
    FROM lote
), taken AS (
    SELECT *, year(fecha_cosecha)::INTEGER AS anio FROM cosecha JOIN located USING (id_lote)
)
SELECT (3 - grouping(province) - grouping(town) - grouping(anio))::INTEGER AS depth,
       province, town, anio, count(*) AS harvests, count(DISTINCT id_lote) AS lots,
       sum(kilos_cosechados)::BIGINT AS kilos
FROM taken
GROUP BY ROLLUP (province, town, anio)
HAVING harvests > 0
