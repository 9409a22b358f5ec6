"""Graph analytics on workers and lots connected by shared work."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, ltrim

from leafledger.analytics.workforce import union_activities
from leafledger.functions.dates import month_label, month_start
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import fold_case_and_accents, fold_text
from leafledger.operators.graphs import (
    connected_components,
    find_nearest_sources,
    build_star_edges,
)
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize


def find_work_crews(harvests: DataFrame) -> DataFrame:
    """Find crews: connected components of workers who harvested the same lot on the same day."""
    shift_keys = ["id_lote", "fecha_cosecha"]
    worker_shifts = harvests.select("id_personal", *shift_keys).filter(
        all_not_null("id_personal", *shift_keys)
    )
    components = connected_components(
        build_star_edges(worker_shifts, shift_keys, "id_personal")
    )
    members = materialize(
        worker_shifts.groupBy("id_personal")
        .count()
        .join(components.toDF("id_personal", "component"), "id_personal", "left")
        .select(
            "id_personal",
            coalesce("component", "id_personal").alias("crew_id"),
            "count",
        )
    )
    crew_totals = members.groupBy("crew_id").agg(
        count("*").alias("crew_size"), F.sum("count").alias("crew_harvests")
    )
    return join_totals(members, crew_totals, "crew_id").select(
        "id_personal", *crew_totals.columns
    )


def trace_lot_exposure(
    harvests: DataFrame, tasks: DataFrame, treatment: str = "Fumigación"
) -> DataFrame:
    """Find lots potentially exposed to a treatment through shared workers, per calendar month.

    A lot is a source if the description of one of its tasks starts with ``treatment``. Two lots
    are one hop apart if the same worker visited both in that month.
    """
    month = month_start("fecha").alias("month")
    lot_node = col("id_lote").alias("node")
    visits = (
        union_activities(harvests, tasks)
        .filter(all_not_null("fecha", "id_personal", "id_lote"))
        .select(month, col("id_personal").alias("group"), lot_node)
    )
    is_treatment = ltrim(fold_case_and_accents("descripcion")).startswith(
        fold_text(treatment)
    )
    treated_lots = tasks.filter(all_not_null("fecha", "id_lote") & is_treatment).select(
        month, lot_node
    )
    return find_nearest_sources(visits, treated_lots, scope="month").select(
        month_label("month").alias("mes"),
        col("node").alias("id_lote"),
        "hops",
        col("source").alias("source_lot"),
    )
