SELECT nombre_lote, ubicacion,
       (SELECT sum(kilos_cosechados) FROM cosecha WHERE cosecha.id_lote = lote.id_lote)::BIGINT
       AS total_kilos_historico
FROM lote SEMI JOIN cosecha USING (id_lote)
