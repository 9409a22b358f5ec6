WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_entrega, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_entrega) >= '0001'
                THEN try_cast(trim(fecha_entrega) AS DATE) END AS day,
           CASE WHEN regexp_full_match(kilos_entregados, ' *[+-]?[0-9]+ *')
                THEN try_cast(kilos_entregados AS INTEGER) END AS kilos
    FROM carga_entrega
), checked AS (
    SELECT *,
           (id_cosecha IS NOT NULL AND id_cosecha NOT IN (SELECT id_cosechas FROM cosecha))
           OR (fecha_entrega IS NOT NULL AND day IS NULL)
           OR (kilos_entregados IS NOT NULL AND kilos IS NULL) AS faulty
    FROM lines
), rejected AS (
    SELECT id_envio FROM checked
    WHERE faulty
       OR id_entrega IN (SELECT id_entrega FROM entrega)
       OR EXISTS (FROM lines
                  WHERE lines.id_entrega = checked.id_entrega AND lines.id_fila < checked.id_fila)
), known AS (
    SELECT id_entrega FROM entrega UNION ALL SELECT id_entrega FROM carga_entrega
)
SELECT id_fila,
       coalesce(id_entrega, (SELECT coalesce(max(id_entrega), 0) FROM known)
                + row_number() OVER (PARTITION BY id_entrega ORDER BY id_fila)) AS id_entrega,
       id_cosecha, day AS fecha_entrega, kilos AS kilos_entregados
FROM lines ANTI JOIN rejected USING (id_envio)
