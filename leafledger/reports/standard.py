"""Standard reports on production, workers and sales.

Records are aggregated by key before joining to the dimension tables for names. This avoids join
skew from high-volume lots, workers or customers, and keeps entities with the same name separate.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, lit, year

from leafledger.functions.dates import completed_years, month_label, month_start
from leafledger.functions.measures import exact_mean
from leafledger.functions.text import fold_text
from leafledger.operators.ranking import rank_descending

# Maps each sales listing argument to the column it sorts by, descending.
SORT_COLUMNS = {"monto": "monto", "fecha": "fecha_venta"}


def production_by_lot(harvests: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the name, location and all-time kilos of each lot with at least one harvest."""
    return (
        harvests.groupBy("id_lote")
        .agg(F.sum("kilos_cosechados").alias("total_kilos_historico"))
        .join(lots, "id_lote")
        .select("nombre_lote", "ubicacion", "total_kilos_historico")
    )


def harvest_detail(
    harvests: DataFrame, lots: DataFrame, workers: DataFrame
) -> DataFrame:
    """Return harvests that match both a lot and a worker, with the lot and worker names."""
    return (
        harvests.join(lots, "id_lote")
        .join(workers, "id_personal")
        .select(
            "id_cosechas",
            "fecha_cosecha",
            "nombre_lote",
            col("nombre_completo").alias("nombre_cosechero"),
            "kilos_cosechados",
        )
    )


def mean_sale(sales: DataFrame) -> DataFrame:
    """Return a single row with the VIP ``threshold``, the mean of all non-null sale amounts."""
    return sales.agg(exact_mean("monto").alias("threshold"))


def above_average_sales(sales: DataFrame) -> DataFrame:
    """Return the VIP sales, whose amount is strictly above the mean."""
    return sales.filter(col("monto") > mean_sale(sales).scalar())


def harvester_ranking(harvests: DataFrame, workers: DataFrame) -> DataFrame:
    """Rank workers of any role by total kilos, descending, with a count of harvests (not days)."""
    return (
        harvests.groupBy("id_personal")
        .agg(
            F.sum("kilos_cosechados").alias("kilos_totales"),
            count("*").alias("cantidad_jornadas"),
        )
        .join(workers, "id_personal")
        .orderBy(desc_nulls_last("kilos_totales"), "id_personal")
        .select("nombre_completo", "kilos_totales", "cantidad_jornadas")
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    """Return the purchase count and total spend per ``id_cliente``."""
    return sales.groupBy("id_cliente").agg(
        count("*").alias("total_compras"), F.sum("monto").alias("total_invertido")
    )


def customer_sales_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the name, purchase count and total spend of each customer with at least one sale."""
    joined = customer_totals(sales).join(customers, "id_cliente")
    return joined.select("nombre", "total_compras", "total_invertido")


def monthly_totals(harvests: DataFrame) -> DataFrame:
    """Aggregate harvest count and kilos by month, for a batch or streaming DataFrame.

    Harvests without a date are grouped under a null month.
    """
    return (
        harvests.groupBy(month_start("fecha_cosecha").alias("mes"))
        .agg(
            count("*").alias("harvests"),
            F.sum("kilos_cosechados").alias("kilos_totales"),
        )
        .withColumn("mes", month_label("mes"))
    )


def monthly_harvest(harvests: DataFrame) -> DataFrame:
    """Return kilos for each month with a harvest, in chronological order with nulls first."""
    return monthly_totals(harvests).select("mes", "kilos_totales").orderBy("mes")


def yearly_harvest(harvests: DataFrame) -> DataFrame:
    """Return kilos for each year with a harvest, in chronological order with nulls first."""
    return (
        harvests.groupBy(year("fecha_cosecha").alias("anio"))
        .agg(F.sum("kilos_cosechados").alias("kilos_anuales"))
        .orderBy("anio")
    )


def tenure_report(workers: DataFrame, as_of: date) -> DataFrame:
    """Return each worker's name and completed years of service."""
    years = completed_years("fecha_inicio", lit(as_of))
    return workers.select("nombre_completo", years.alias("anios"))


def list_sales(sales: DataFrame, sort_by: str | None) -> DataFrame:
    """Return all sales in descending order of amount (``"monto"``) or date (``"fecha"``).

    ``sort_by`` is case- and accent-insensitive, and any other value leaves the sales unsorted.
    Sorted output includes ``list_position`` so its order can be restored after a write. ``sales``
    is evaluated more than once and must be deterministic, as a stored table is.
    """
    sort_column = SORT_COLUMNS.get(fold_text(sort_by or ""))
    if sort_column is None:
        return sales
    return rank_descending(sales, sort_column, "id_ventas", "list_position")
