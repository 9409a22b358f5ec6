WITH marked AS (
    SELECT *, fecha_hora > lag(fecha_hora) OVER (PARTITION BY usuario ORDER BY fecha_hora)
                           + INTERVAL 30 MINUTES AS opens
    FROM log_auditoria_ventas WHERE usuario IS NOT NULL AND fecha_hora IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY usuario ORDER BY fecha_hora) AS session
    FROM marked
)
SELECT usuario, min(fecha_hora) AS first_entry, max(fecha_hora) AS last_entry,
       count(*) AS entries, count(*) FILTER (accion = 'INSERT') AS inserts
FROM numbered
GROUP BY usuario, session
