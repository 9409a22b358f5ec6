WITH roles(spelling) AS (VALUES ('Capataz'), ('Cosechero'), ('Administrativo'), ('Encargado'))
SELECT id_personal, nombre_completo, rol, if(rol IS NULL, 'missing', 'unknown') AS reason
FROM persona ANTI JOIN roles ON rtrim(strip_accents(lower(rol)), ' ') = lower(spelling)
