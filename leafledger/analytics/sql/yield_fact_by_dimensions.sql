WITH shares AS (
    SELECT *, kilos_cosechados * (monto * 100)::HUGEINT
              // sum((monto * 100)::BIGINT) OVER (PARTITION BY id_cosechas) AS share
    FROM venta
    JOIN entrega USING (id_entrega)
    JOIN cosecha ON id_cosechas = id_cosecha
    WHERE monto > 0
), allocated AS (
    SELECT *, share + if(id_ventas = min(id_ventas) OVER harvest,
                         kilos_cosechados - sum(share) OVER harvest, 0) AS kilos
    FROM shares
    WINDOW harvest AS (PARTITION BY id_cosechas)
)
SELECT id_lote, id_cliente, id_personal, year(fecha_venta)::INTEGER AS anio, count(*) AS sale_count,
       sum(kilos)::BIGINT AS kilos_allocated, sum(monto)::DECIMAL(20, 2) AS total_monto_venta
FROM allocated
GROUP BY ALL
