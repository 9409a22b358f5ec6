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
), winners AS (
    SELECT id_entrega, id_cosecha, day, kilos
    FROM checked
    WHERE id_entrega IS NOT NULL AND NOT faulty
    QUALIFY row_number() OVER (PARTITION BY id_entrega ORDER BY recibido DESC, id_fila DESC) = 1
)
SELECT *, 'kept' AS action FROM entrega ANTI JOIN winners USING (id_entrega)
UNION ALL
SELECT *, if(id_entrega IN (SELECT id_entrega FROM entrega), 'updated', 'inserted') FROM winners
