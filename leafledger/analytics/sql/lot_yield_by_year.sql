WITH totals AS (
    SELECT id_lote, year(fecha_cosecha)::INTEGER AS anio, sum(kilos_cosechados)::BIGINT AS kilos
    FROM cosecha WHERE fecha_cosecha IS NOT NULL GROUP BY ALL
), yields AS (
    SELECT totals.*,
       CASE WHEN hectareas > 0
            THEN sign(kilos) * ((abs(kilos::HUGEINT) * 20000 + (hectareas * 100)::BIGINT)
                 // (hectareas * 200)::BIGINT) * 0.01
            ELSE 0 END::DECIMAL(20, 2) AS rendimiento
    FROM totals JOIN lote USING (id_lote)
)
SELECT this.*, previous.rendimiento AS previous_rendimiento,
       (this.rendimiento - previous.rendimiento)::DECIMAL(20, 2) AS rendimiento_change
FROM yields AS this
LEFT JOIN yields AS previous ON previous.id_lote = this.id_lote AND previous.anio = this.anio - 1
