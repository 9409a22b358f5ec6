"""Standard views and lookup functions, exposed under their established SQL names.

They are defined as SQL text because a view created from a DataFrame would snapshot its tables' file
listings and miss later appends. Appends through the database or the catalog are visible
immediately; files added externally are visible after ``REFRESH TABLE``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafledger.functions.text import fold_text
from leafledger.operators.joins import join_totals
from leafledger.operators.ordering import number_presorted_rows
from leafledger.reports.standard import SORT_COLUMNS
from leafledger.sources.catalog import quote_identifier, sql_string_literal

VIEWS = {
    "vw_produccion_por_lote": """
        WITH per_lot AS (
            SELECT id_lote, sum(kilos_cosechados) AS total_kilos_historico
            FROM {namespace}.cosecha GROUP BY id_lote)
        SELECT nombre_lote, ubicacion, total_kilos_historico
        FROM per_lot JOIN {namespace}.lote USING (id_lote)""",
    "vw_detalle_cosecha_completo": """
        SELECT id_cosechas, fecha_cosecha, nombre_lote, nombre_completo AS nombre_cosechero,
               kilos_cosechados
        FROM {namespace}.cosecha
        JOIN {namespace}.lote USING (id_lote)
        JOIN {namespace}.persona USING (id_personal)""",
    "vw_ranking_cosecheros": """
        WITH per_worker AS (
            SELECT id_personal, sum(kilos_cosechados) AS kilos_totales,
                   count(*) AS cantidad_jornadas
            FROM {namespace}.cosecha GROUP BY id_personal)
        SELECT nombre_completo, kilos_totales, cantidad_jornadas
        FROM per_worker JOIN {namespace}.persona USING (id_personal)
        ORDER BY kilos_totales DESC NULLS LAST, id_personal""",
    "vw_resumen_ventas_cliente": """
        WITH per_customer AS (
            SELECT id_cliente, count(*) AS total_compras, sum(monto) AS total_invertido
            FROM {namespace}.venta GROUP BY id_cliente)
        SELECT nombre, total_compras, total_invertido
        FROM per_customer JOIN {namespace}.cliente USING (id_cliente)""",
    "vw_ventas_vip": """
        WITH exact_mean AS (
            SELECT (sum(monto::DECIMAL(14, 2)) * 10000000) DIV nullif(count(monto), 0) AS scaled
            FROM {namespace}.venta)
        SELECT * FROM {namespace}.venta
        WHERE monto > (SELECT round(scaled::DECIMAL(20, 0) / 10000000, 6) FROM exact_mean)""",
}

# Maps each view to the column summed for its control total.
VIEW_MEASURES = {
    "vw_produccion_por_lote": "total_kilos_historico",
    "vw_detalle_cosecha_completo": "kilos_cosechados",
    "vw_ranking_cosecheros": "kilos_totales",
    "vw_resumen_ventas_cliente": "total_invertido",
    "vw_ventas_vip": "monto",
}

# Spark decorrelates each lookup into a single join over all input rows. Keys are unique, so max()
# just returns the one matching value.
_YIELD_FUNCTION = """
    fn_calcular_rendimiento(harvest_key BIGINT)
    RETURNS DECIMAL(10, 2)
    COMMENT 'Kilos per hectare of a harvest; 0.00 without a lot of positive area'
    RETURN
        SELECT if(count(*) = 0, 0,
                  try_cast(max(kilos_cosechados::DECIMAL(22, 3) / hectareas) AS DECIMAL(10, 2)))
        FROM {namespace}.cosecha JOIN {namespace}.lote USING (id_lote)
        WHERE id_cosechas = harvest_key AND hectareas > 0"""

_TENURE_FUNCTION = """
    fn_antiguedad_empleado(worker_key BIGINT)
    RETURNS INT
    COMMENT 'Completed years of service of a worker; null if the start is unknown'
    RETURN
        SELECT max((year({today}) - year(fecha_inicio)) * 10000
                   + (month({today}) - month(fecha_inicio)) * 100
                   + day({today}) - day(fecha_inicio)) DIV 10000
        FROM {namespace}.persona
        WHERE id_personal = worker_key"""

SALES_LISTING = "sp_ordenar_ventas"

# Once the parameter is bound, Spark constant-folds the conditions and eliminates any no-op sort.
_LISTING_STATEMENT = """
    SELECT * EXCEPT (sort_by)
    FROM (SELECT *, collate(string(?), 'UNICODE_CI_AI') AS sort_by FROM {namespace}.venta)
    ORDER BY if(sort_by = 'monto', monto, NULL) DESC NULLS LAST,
             if(sort_by = 'fecha', fecha_venta, NULL) DESC NULLS LAST,
             if(sort_by IN ('monto', 'fecha'), id_ventas, NULL)"""


def create_sales_listing(spark: SparkSession, namespace: str) -> None:
    """Declare the session variable used by ``EXECUTE IMMEDIATE sp_ordenar_ventas USING 'monto'``.

    The listing is a named statement because views and table functions do not guarantee row order.
    """
    statement = sql_string_literal(
        _LISTING_STATEMENT.format(namespace=quote_identifier(namespace))
    )
    spark.sql(f"DECLARE OR REPLACE VARIABLE {SALES_LISTING} STRING DEFAULT {statement}")


def create_views(spark: SparkSession, namespace: str, temporary: bool = False) -> None:
    """Create the five standard views over a namespace, either persisted in it or session-scoped."""
    for name, template in VIEWS.items():
        query = template.format(namespace=quote_identifier(namespace))
        spark.sql(
            f"{_build_create_prefix('VIEW', namespace, temporary)}{name} AS {query}"
        )


def create_functions(
    spark: SparkSession,
    namespace: str,
    as_of: date | None = None,
    temporary: bool = False,
) -> None:
    """Create the yield and tenure functions. Without ``as_of``, tenure uses the current date."""
    today = f"DATE '{as_of.isoformat()}'" if as_of else "current_date()"
    for template in (_YIELD_FUNCTION, _TENURE_FUNCTION):
        definition = template.format(
            namespace=quote_identifier(namespace), today=today
        ).strip()
        spark.sql(_build_create_prefix("FUNCTION", namespace, temporary) + definition)


def view_totals(spark: SparkSession) -> DataFrame:
    """Return the row count and control total (kilos or amount) of each view in the session."""
    return spark.sql(
        " UNION ALL ".join(f"""SELECT '{name}' AS view_name, count(*) AS row_count,
                       sum({measure})::DECIMAL(30, 2) AS total
                FROM {name}""" for name, measure in VIEW_MEASURES.items())
    )


def yield_and_tenure(keys: DataFrame, namespace: str) -> DataFrame:
    """Call both SQL functions for each distinct ``id_cosecha`` in ``keys``, including unknown ones.

    Tenure is computed once per worker to avoid skew: Spark would otherwise run all lookups for the
    same worker in a single task.
    """
    spark = keys.sparkSession
    harvests = spark.sql(
        f"""SELECT id_cosecha, id_personal, fn_calcular_rendimiento(id_cosecha) AS rendimiento
            FROM (SELECT DISTINCT id_cosecha FROM {{keys}})
            LEFT JOIN {quote_identifier(namespace)}.cosecha ON id_cosecha = id_cosechas""",
        keys=keys,
    )
    tenures = spark.sql(
        f"""SELECT id_personal, fn_antiguedad_empleado(id_personal) AS antiguedad
            FROM {quote_identifier(namespace)}.persona"""
    )
    return join_totals(harvests, tenures, "id_personal", "left").drop("id_personal")


def call_sales_listing(spark: SparkSession, sort_by: str | None) -> DataFrame:
    """Execute the session's sales listing and return its rows in query order."""
    return spark.sql(
        f"EXECUTE IMMEDIATE {SALES_LISTING} USING {sql_string_literal(sort_by)}"
    )


def with_positions(listing: DataFrame, sort_by: str | None) -> DataFrame:
    """Prepend ``sort_argument`` and ``list_position``, the row number (null if unsorted)."""
    if fold_text(sort_by or "") in SORT_COLUMNS:
        numbered, _ = number_presorted_rows(listing, "list_position")
    else:
        numbered = listing.select(lit(None).cast("long").alias("list_position"), "*")
    return numbered.select(lit(sort_by).cast("string").alias("sort_argument"), "*")


def _build_create_prefix(object_type: str, namespace: str, temporary: bool) -> str:
    """Build the ``CREATE`` statement prefix that precedes a view or function name."""
    if temporary:
        return f"CREATE OR REPLACE TEMPORARY {object_type} "
    return f"CREATE OR REPLACE {object_type} {quote_identifier(namespace)}."
