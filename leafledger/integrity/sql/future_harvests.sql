WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha_cosecha, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha_cosecha) >= '0001'
                THEN try_cast(trim(fecha_cosecha) AS DATE) END AS day
    FROM carga_cosecha
)
SELECT id_fila, id_envio, day AS fecha_cosecha, (day - recibido::DATE)::INTEGER AS days_ahead,
       count(*) OVER (PARTITION BY id_envio) AS statement_lines,
       '45000' AS sqlstate, 'Error: La fecha de cosecha no puede ser futura.' AS message
FROM lines
QUALIFY day > recibido::DATE
