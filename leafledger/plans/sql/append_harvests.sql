WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_cosecha, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_cosecha) >= '0001'
                THEN try_cast(trim(fecha_cosecha) AS DATE) END AS day,
           CASE WHEN regexp_full_match(kilos_cosechados, ' *[+-]?[0-9]+ *')
                THEN try_cast(kilos_cosechados AS INTEGER) END AS kilos
    FROM carga_cosecha
), accepted AS (
    SELECT * FROM lines WHERE id_envio NOT IN (
        SELECT id_envio FROM lines
        WHERE (id_lote IS NOT NULL AND id_lote NOT IN (SELECT id_lote FROM lote))
           OR (id_personal IS NOT NULL AND id_personal NOT IN (SELECT id_personal FROM persona))
           OR (fecha_cosecha IS NOT NULL AND day IS NULL)
           OR day > recibido::DATE
           OR (kilos_cosechados IS NOT NULL AND kilos IS NULL))
)
SELECT id_fila,
       (SELECT coalesce(max(id_cosechas), 0) FROM cosecha) + row_number() OVER (ORDER BY id_fila)
       AS id_cosechas,
       id_lote, id_personal, day AS fecha_cosecha, kilos AS kilos_cosechados
FROM accepted
