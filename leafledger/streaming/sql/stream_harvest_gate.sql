WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_cosecha, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_cosecha) >= '0001'
                THEN try_cast(trim(fecha_cosecha) AS DATE) END AS day,
           CASE WHEN regexp_full_match(kilos_cosechados, ' *[+-]?[0-9]+ *')
                THEN try_cast(kilos_cosechados AS INTEGER) END AS kilos
    FROM carga_cosecha
)
SELECT id_fila,
       CASE WHEN lines.fecha_cosecha IS NOT NULL AND day IS NULL THEN 'bad_date'
            WHEN day > recibido::DATE THEN 'future_date'
            WHEN lines.kilos_cosechados IS NOT NULL AND kilos IS NULL THEN 'bad_kilos'
            WHEN id_lote IS NOT NULL AND id_lote NOT IN (SELECT id_lote FROM lote)
            THEN 'unknown_lot'
            WHEN id_personal IS NOT NULL AND id_personal NOT IN (SELECT id_personal FROM persona)
            THEN 'unknown_worker'
            ELSE 'accepted' END AS verdict,
       id_lote, id_personal, day AS fecha_cosecha, kilos AS kilos_cosechados
FROM lines
