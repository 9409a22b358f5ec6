SELECT id_cosechas, fecha_cosecha, nombre_lote, nombre_completo AS nombre_cosechero,
       kilos_cosechados
FROM cosecha JOIN lote USING (id_lote) JOIN persona USING (id_personal)
