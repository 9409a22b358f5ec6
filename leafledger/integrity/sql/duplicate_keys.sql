SELECT id_entrega, id_entrega IN (SELECT id_entrega FROM entrega) AS already_stored,
       count(DISTINCT id_fila) AS queued_lines, count(DISTINCT id_envio) AS statements,
       min(id_fila) AS first_id_fila
FROM carga_entrega
WHERE id_entrega IS NOT NULL
GROUP BY id_entrega
HAVING queued_lines > 1 OR id_entrega IN (SELECT id_entrega FROM entrega)
