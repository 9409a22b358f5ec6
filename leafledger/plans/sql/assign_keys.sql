SELECT id_cosechas, row_number() OVER (ORDER BY fecha_cosecha NULLS LAST, id_cosechas) AS new_key
FROM cosecha
