"""The yield fact table: kilos sold, revenue and kilos per hectare for each lot with a sale."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    unix_date,
    when,
)

from leafledger.functions.measures import kilos_per_hectare
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import add_row_numbers
from leafledger.schema import DELIVERIES, HARVESTS, LOTS, SALES, TOTAL_TYPE, YIELD_FACT
from leafledger.sources import Database

FACT_INPUTS = (SALES, DELIVERIES, HARVESTS, LOTS)

_HARVEST_JOIN_CONDITION = "id_cosecha = id_cosechas"
_MAX_DAY_SENTINEL = 2**31


def aggregate_lot_facts(
    sales: DataFrame, deliveries: DataFrame, harvests: DataFrame, lots: DataFrame
) -> DataFrame:
    """Aggregate sales into one fact row per lot, without the surrogate key.

    Sales are rolled up by delivery, then by harvest, then by lot, so a harvest with multiple sales
    is counted once and every join is one-to-one. Customer, worker and date come from the lot's
    earliest sale, with null dates sorted last.
    """

    def earliest_sale_aggs(*columns: str) -> list[Column]:
        return [min_by(column, "turn").alias(column) for column in columns]

    # Pack the date and sale key into one fixed-width number so Spark can aggregate without sorting.
    sale_day = coalesce(unix_date("fecha_venta"), lit(_MAX_DAY_SENTINEL))
    sort_key = sale_day * lit(Decimal(2**64)) + col("id_ventas")
    sale_aggs = [F.sum("monto").alias("monto"), F.min("turn").alias("turn")]
    sale_aggs += earliest_sale_aggs("id_cliente", "fecha_venta")
    return (
        sales.withColumn("turn", sort_key)
        .groupBy("id_entrega")
        .agg(*sale_aggs)
        .join(deliveries, "id_entrega")
        .groupBy(col("id_cosecha").alias("id_cosechas"))
        .agg(*sale_aggs)
        .join(harvests, "id_cosechas")
        .groupBy("id_lote")
        .agg(
            *earliest_sale_aggs("id_cliente", "id_personal", "fecha_venta"),
            F.sum("kilos_cosechados").alias("total_kilos_cosechados"),
            F.sum("monto").cast(TOTAL_TYPE).alias("total_monto_venta"),
        )
        .join(lots, "id_lote")
        .select(
            "id_lote",
            "id_cliente",
            "id_personal",
            col("fecha_venta").alias("fecha_proceso"),
            "total_kilos_cosechados",
            "total_monto_venta",
            kilos_per_hectare("total_kilos_cosechados").alias(
                "rendimiento_por_hectarea"
            ),
        )
    )


def yield_fact(
    sales: DataFrame, deliveries: DataFrame, harvests: DataFrame, lots: DataFrame
) -> DataFrame:
    """Build the full fact table, assigning surrogate keys from 1 in lot order."""
    return add_row_numbers(
        aggregate_lot_facts(sales, deliveries, harvests, lots), ["id_lote"], "id_hecho"
    )


def refresh_yield_fact(
    database: Database,
    new_sales: DataFrame,
    sales: DataFrame,
    deliveries: DataFrame,
    harvests: DataFrame,
    lots: DataFrame,
) -> DataFrame:
    """Upsert the fact rows of the lots affected by ``new_sales``.

    ``sales`` must contain both existing and new sales. Affected lots are fully recomputed, so
    previously sold harvests are not double-counted and the refresh is idempotent. Existing lots
    keep their ``id_hecho``.

    Returns the stored table with an ``action`` for each lot: ``inserted``, ``updated`` or ``kept``.
    """
    affected_lots = materialize(_find_affected_lots(new_sales, deliveries, harvests))
    # Pre-filtering the inputs is only worth the cost when fewer than half the lots are affected.
    if affected_lots.count() < lots.count() / 2:
        harvests = materialize(harvests.join(affected_lots, "id_lote", "left_semi"))
        deliveries = materialize(
            deliveries.join(harvests, expr(_HARVEST_JOIN_CONDITION), "left_semi")
        )
        sales = materialize(sales.join(deliveries, "id_entrega", "left_semi"))

    existing = database.read(YIELD_FACT)
    changed = materialize(
        aggregate_lot_facts(
            sales,
            deliveries,
            harvests,
            lots.join(affected_lots, "id_lote", "left_semi"),
        )
        .join(existing.select("id_lote", "id_hecho"), "id_lote", "left")
        .withColumn("action", when(isnull("id_hecho"), "inserted").otherwise("updated"))
    )
    new_lots_first = [isnotnull("id_hecho"), "id_lote"]
    numbered = add_row_numbers(
        changed, new_lots_first, "next_key", after=database.largest_key(YIELD_FACT)
    )
    upserted = numbered.withColumn("id_hecho", coalesce("id_hecho", "next_key"))
    unchanged = existing.join(changed, "id_lote", "left_anti")
    database.replace(
        YIELD_FACT, unchanged.unionByName(upserted.select(*YIELD_FACT.columns))
    )

    actions = changed.select("id_lote", "action")
    return (
        database.read(YIELD_FACT)
        .join(actions, "id_lote", "left")
        .fillna({"action": "kept"})
    )


def _find_affected_lots(
    sales: DataFrame, deliveries: DataFrame, harvests: DataFrame
) -> DataFrame:
    sold_deliveries = deliveries.join(
        sales.select("id_entrega").distinct(), "id_entrega", "left_semi"
    )
    sold_harvests = harvests.join(
        sold_deliveries.select("id_cosecha").distinct(),
        expr(_HARVEST_JOIN_CONDITION),
        "left_semi",
    )
    return sold_harvests.select("id_lote").distinct()
