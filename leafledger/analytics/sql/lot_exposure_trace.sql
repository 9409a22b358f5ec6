WITH RECURSIVE visits(mes, id_lote, id_personal) AS (
    SELECT strftime(fecha_cosecha, '%Y-%m'), id_lote, id_personal FROM cosecha
    UNION
    SELECT strftime(fecha, '%Y-%m'), id_lote, id_personal FROM tarea
), neighbours AS (
    SELECT DISTINCT mes, one.id_lote AS a, other.id_lote AS b
    FROM visits AS one JOIN visits AS other USING (mes, id_personal)
    WHERE a <> b
), reached(mes, id_lote, hops, source_lot) USING KEY (mes, id_lote) AS (
    SELECT DISTINCT strftime(fecha, '%Y-%m'), id_lote, 0, id_lote
    FROM tarea
    WHERE trim(strip_accents(lower(descripcion)), ' ') LIKE 'fumigacion%'
      AND fecha IS NOT NULL AND id_lote IS NOT NULL
    UNION ALL
    SELECT reached.mes, b, min(reached.hops) + 1, min(reached.source_lot)
    FROM reached
    JOIN neighbours ON neighbours.mes = reached.mes AND a = reached.id_lote
    ANTI JOIN recurring.reached AS known ON known.mes = reached.mes AND known.id_lote = b
    GROUP BY reached.mes, b
)
SELECT * FROM reached
