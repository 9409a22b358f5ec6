"""Per-lot harvest analytics: campaigns, preceding tasks and weight outliers.

All three use windows partitioned by lot. To handle skew, lots with more than ``hot_above`` records
are split off and pre-aggregated by day or into a histogram, and the results are joined back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    expr,
    floor,
    lag,
    median,
    unix_date,
    when,
    zeroifnull,
)

from leafledger.functions.dates import is_peak_season
from leafledger.functions.nulls import all_not_null
from leafledger.operators.joins import join_totals, union_all
from leafledger.operators.lineage import materialize
from leafledger.operators.quantiles import exact_median
from leafledger.operators.skew import HOT_GROUP_THRESHOLD, split_hot_groups

_LOT_DAY_KEYS = ["id_lote", "fecha"]
_LOT_SEASON_KEYS = ["id_lote", "peak"]
_ABS_DEVIATION_EXPR = "abs(kilos_cosechados - median_kilos)"


def harvest_campaigns(
    harvests: DataFrame,
    longest_pause_days: int = 7,
    hot_above: int = HOT_GROUP_THRESHOLD,
) -> DataFrame:
    """Sessionize each lot's harvests into campaigns, with the gap in days before each campaign."""
    lot_window = Window.partitionBy("id_lote").orderBy("fecha")

    def with_campaign(df: DataFrame) -> DataFrame:
        gap_days = datediff("fecha", lag("fecha").over(lot_window))
        with_gaps = df.withColumn("rest", when(gap_days > longest_pause_days, gap_days))
        return with_gaps.withColumn(
            "campaign_no", count("rest").over(lot_window).cast("int") + 1
        )

    def aggregate_campaigns(df: DataFrame) -> DataFrame:
        return df.groupBy("id_lote", "campaign_no").agg(
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            count("*").alias("harvests"),
            count_distinct("id_personal").alias("workers"),
            F.sum("kilos_cosechados").alias("kilos"),
            F.max("rest").alias("rest_days"),
        )

    valid_harvests = harvests.withColumnRenamed("fecha_cosecha", "fecha").filter(
        all_not_null(*_LOT_DAY_KEYS)
    )
    regular, hot = split_hot_groups(valid_harvests, ["id_lote"], hot_above)
    hot = join_totals(
        hot, with_campaign(hot.select(*_LOT_DAY_KEYS).distinct()), _LOT_DAY_KEYS
    )
    return aggregate_campaigns(with_campaign(regular)).union(aggregate_campaigns(hot))


def tasks_before_harvest(
    harvests: DataFrame, tasks: DataFrame, hot_above: int = HOT_GROUP_THRESHOLD
) -> DataFrame:
    """Return the lot's latest task and trailing 90-day task count as of each harvest date.

    This as-of join unions harvests and tasks into one timeline per lot to avoid a pairwise join.
    """
    lot_window = Window.partitionBy("id_lote").orderBy("day_number")

    def with_task_history(df: DataFrame) -> DataFrame:
        latest_task = F.max("task").over(lot_window)
        recent_task_count = F.sum("tasks").over(lot_window.rangeBetween(-90, 0))
        with_day_number = df.withColumn("day_number", unix_date("fecha"))
        return with_day_number.withColumns(
            {"task": latest_task, "tasks": recent_task_count}
        )

    harvest_events = harvests.selectExpr(
        "id_cosechas", "id_lote", "fecha_cosecha AS fecha"
    )
    task_events = tasks.selectExpr(
        *_LOT_DAY_KEYS, "(fecha, id_tarea, descripcion) AS task", "1 AS tasks"
    )
    timeline = union_all([harvest_events, task_events]).filter(
        all_not_null(*_LOT_DAY_KEYS)
    )
    regular, hot = split_hot_groups(timeline, ["id_lote"], hot_above)
    hot_daily = hot.groupBy(*_LOT_DAY_KEYS).agg(
        F.max("task").alias("task"), F.sum("tasks").alias("tasks")
    )
    parts = [
        with_task_history(regular),
        join_totals(
            hot.select(*harvest_events.columns),
            with_task_history(hot_daily),
            _LOT_DAY_KEYS,
        ),
        harvest_events.filter("id_lote IS NULL OR fecha IS NULL"),
    ]
    return (
        union_all(parts)
        .filter(all_not_null("id_cosechas"))
        .select(
            "id_cosechas",
            "task.id_tarea",
            "task.descripcion",
            datediff("fecha", "task.fecha").alias("days_since_task"),
            zeroifnull("tasks").alias("tasks_90_days"),
        )
    )


def harvest_outliers(
    harvests: DataFrame, deviations: int = 6, hot_above: int = HOT_GROUP_THRESHOLD
) -> DataFrame:
    """Find weights more than ``deviations`` MADs from the median of their lot and season.

    The median and median absolute deviation (MAD) are robust to the data entry errors being
    detected, such as grams entered as kilos. A group in which most weights are equal has a MAD of
    zero and yields no outliers.
    """
    valid_harvests = harvests.filter(
        all_not_null("id_lote", "fecha_cosecha", "kilos_cosechados")
    ).select(
        "id_cosechas",
        "id_lote",
        is_peak_season("fecha_cosecha").alias("peak"),
        "kilos_cosechados",
    )
    regular, hot = split_hot_groups(valid_harvests, _LOT_SEASON_KEYS, hot_above)
    season_window = Window.partitionBy(*_LOT_SEASON_KEYS)
    with_median = regular.withColumn(
        "median_kilos", median("kilos_cosechados").over(season_window)
    )
    with_mad = with_median.withColumn(
        "median_deviation", median(expr(_ABS_DEVIATION_EXPR)).over(season_window)
    )
    if not hot.isEmpty():
        with_mad = with_mad.unionByName(
            hot.join(_medians_from_histograms(hot), _LOT_SEASON_KEYS)
        )
    mad = col("median_deviation")
    outliers = with_mad.filter(
        (mad > 0) & (expr(_ABS_DEVIATION_EXPR) > mad * deviations)
    )
    return outliers.select(*valid_harvests.columns, "median_kilos", mad)


def _medians_from_histograms(harvests: DataFrame) -> DataFrame:
    """Compute ``median_kilos`` and ``median_deviation`` per lot and season, at any group size."""
    histogram = materialize(
        harvests.groupBy(*_LOT_SEASON_KEYS, "kilos_cosechados").count()
    )
    medians = exact_median(histogram, _LOT_SEASON_KEYS, "kilos_cosechados").toDF(
        *_LOT_SEASON_KEYS, "median_kilos"
    )
    # All deviations share the median's fractional part (0 or .5), so floor them and add it back below.
    abs_deviations = histogram.join(materialize(medians), _LOT_SEASON_KEYS).withColumn(
        "distance", floor(expr(_ABS_DEVIATION_EXPR))
    )
    return materialize(
        exact_median(abs_deviations, medians.columns, "distance").selectExpr(
            *medians.columns, "median + pmod(median_kilos, 1) AS median_deviation"
        )
    )
