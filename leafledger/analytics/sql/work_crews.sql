WITH RECURSIVE taken AS (
    SELECT id_personal, id_lote, fecha_cosecha FROM cosecha
    WHERE id_personal IS NOT NULL AND id_lote IS NOT NULL AND fecha_cosecha IS NOT NULL
), links AS (
    SELECT DISTINCT one.id_personal AS a, other.id_personal AS b
    FROM taken AS one JOIN taken AS other USING (id_lote, fecha_cosecha)
), reached(origin, id_personal) AS (
    SELECT a, a FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = id_personal
), members AS (
    SELECT id_personal, min(origin) AS crew_id FROM reached GROUP BY ALL
), crews AS (
    SELECT crew_id, count(DISTINCT id_personal) AS crew_size, count(*) AS crew_harvests
    FROM taken JOIN members USING (id_personal) GROUP BY ALL
)
SELECT id_personal, crew_id, crew_size, crew_harvests FROM members JOIN crews USING (crew_id)
