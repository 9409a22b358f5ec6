WITH lines AS (
    SELECT DISTINCT *,
           CASE WHEN regexp_full_match(fecha, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND trim(fecha) >= '0001'
                THEN try_cast(trim(fecha) AS DATE) END AS day
    FROM carga_tarea
)
SELECT id_fila,
       (SELECT coalesce(max(id_tarea), 0) FROM tarea) + row_number() OVER (ORDER BY id_fila)
       AS id_tarea,
       id_lote, id_personal, descripcion, day AS fecha
FROM lines
WHERE (id_lote IS NULL OR id_lote IN (SELECT id_lote FROM lote))
  AND (id_personal IS NULL OR id_personal IN (SELECT id_personal FROM persona))
  AND (descripcion IS NULL OR length(descripcion) <= 50)
  AND (lines.fecha IS NULL OR day IS NOT NULL)
