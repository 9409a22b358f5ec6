"""Workforce productivity metrics and detection of inactive lots, workers and customers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    rank,
    when,
    year,
    zeroifnull,
)

from leafledger.functions.dates import completed_years, month_label, month_start
from leafledger.functions.measures import safe_divide
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import canonicalize
from leafledger.operators.joins import union_all
from leafledger.operators.lineage import materialize
from leafledger.schema import CUSTOMERS, LOTS, ROLES, WORKERS, Table


def top_harvesters_per_year(
    harvests: DataFrame, workers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` workers by kilos harvested in each year, including ties.

    Spark applies the rank limit within each partition before shuffling by year.
    """
    worker_totals = materialize(
        harvests.filter(all_not_null("fecha_cosecha", "kilos_cosechados"))
        .groupBy("id_personal", year("fecha_cosecha").alias("anio"))
        .agg(
            F.sum("kilos_cosechados").alias("kilos"),
            count_distinct("fecha_cosecha").alias("days_worked"),
        )
        .join(workers.select("id_personal", "nombre_completo"), "id_personal")
    )
    rank_window = Window.partitionBy("anio").orderBy(desc("kilos"))
    ranked = worker_totals.withColumn("kilos_rank", rank().over(rank_window))
    yearly_totals = worker_totals.groupBy("anio").agg(
        F.sum("kilos").alias("year_kilos")
    )
    return (
        ranked.filter(col("kilos_rank") <= top_n)
        .join(yearly_totals, "anio")
        .select(
            "anio",
            "id_personal",
            "nombre_completo",
            "kilos_rank",
            "kilos",
            "days_worked",
            safe_divide("kilos", "year_kilos").alias("share_of_year"),
        )
    )


def union_activities(harvests: DataFrame, tasks: DataFrame) -> DataFrame:
    """Union harvests and field tasks into activity records with a worker, lot and ``fecha``."""
    harvest_activities = harvests.selectExpr(
        "id_personal",
        "id_lote",
        "fecha_cosecha AS fecha",
        "true AS is_harvest",
        "kilos_cosechados",
    )
    task_activities = tasks.selectExpr(
        "id_personal", "id_lote", "fecha", "false AS is_harvest"
    )
    return union_all([harvest_activities, task_activities])


def worker_monthly_workload(
    harvests: DataFrame, tasks: DataFrame, workers: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate harvests, tasks, days worked, lots and kilos by worker and month.

    Planned work, dated after ``as_of``, is excluded.
    """
    # Count days with a bitmask (one bit per day of the month) to avoid a second distinct
    # aggregate, which would add another copy of every row.
    days_worked = expr("bit_count(bit_or(shiftleft(1L, day(fecha))))").cast("long")
    return (
        union_activities(harvests, tasks)
        .filter(col("fecha") <= as_of)
        .groupBy("id_personal", month_start("fecha").alias("mes"))
        .agg(
            count_if("is_harvest").alias("harvests"),
            count_if(~col("is_harvest")).alias("tasks"),
            days_worked.alias("days_worked"),
            count_distinct("id_lote").alias("lots"),
            F.sum("kilos_cosechados").alias("kilos"),
        )
        .join(workers.select("id_personal"), "id_personal")
        .withColumn("mes", month_label("mes"))
    )


def productivity_by_tenure(harvests: DataFrame, workers: DataFrame) -> DataFrame:
    """Compute mean kilos per harvest by role and years of tenure on the harvest date."""
    return (
        harvests.filter(all_not_null("kilos_cosechados"))
        .groupBy("id_personal", "fecha_cosecha")
        .agg(count("*").alias("harvests"), F.sum("kilos_cosechados").alias("kilos"))
        .join(workers.withColumn("rol", canonicalize("rol", ROLES)), "id_personal")
        .filter("fecha_inicio <= fecha_cosecha")
        .groupBy(
            "rol", completed_years("fecha_inicio", "fecha_cosecha").alias("antiguedad")
        )
        .agg(
            count_distinct("id_personal").alias("workers"),
            F.sum("harvests").alias("harvests"),
            F.sum("kilos").alias("kilos"),
        )
        .withColumn("mean_kilos", safe_divide("kilos", "harvests"))
    )


def find_inactive_entities(
    lots: DataFrame,
    workers: DataFrame,
    customers: DataFrame,
    harvests: DataFrame,
    tasks: DataFrame,
    sales: DataFrame,
    as_of: date,
) -> DataFrame:
    """Find lots, workers and customers with no activity in the 12 months up to ``as_of``.

    Entities that have never been active are included.
    """
    cutoff_date = add_months(lit(as_of), -12)

    def find_inactive(
        table: Table,
        entities: DataFrame,
        name_col: str,
        activities: DataFrame,
        date_col: str,
    ) -> DataFrame:
        activity_stats = activities.groupBy(table.key).agg(
            count("*").alias("record_count"),
            F.max(when(col(date_col) <= as_of, col(date_col))).alias("last_active"),
        )
        return (
            entities.join(activity_stats, table.key, "left")
            .filter(isnull("last_active") | (col("last_active") <= cutoff_date))
            .select(
                lit(table.name).alias("table_name"),
                col(table.key).alias("entity_id"),
                col(name_col).alias("entity_name"),
                zeroifnull("record_count").alias("record_count"),
                "last_active",
            )
        )

    return union_all(
        [
            find_inactive(LOTS, lots, "nombre_lote", harvests, "fecha_cosecha"),
            find_inactive(
                WORKERS,
                workers,
                "nombre_completo",
                union_activities(harvests, tasks),
                "fecha",
            ),
            find_inactive(CUSTOMERS, customers, "nombre", sales, "fecha_venta"),
        ]
    )
