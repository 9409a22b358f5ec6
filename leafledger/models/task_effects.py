"""Estimate which kinds of field task are followed by higher harvest yields.

Plain averages would be confounded: productive lots may get more care, and some tasks happen in the
weeks before peak season. Harvests are therefore compared within each lot, after removing the
calendar-month effects shared by all lots. Each task kind is estimated separately, so an effect is
attributed to both of two kinds that always occur together.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expm1,
    expr,
    floor,
    lead,
    least,
    ln,
    regexp_replace,
    sequence,
    trim,
    try_divide,
    unix_date,
)

from leafledger.functions.constants import interpolate
from leafledger.functions.dates import month_index
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import fold_case_and_accents
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize

# Effective sample size at which a lot gets a weight of 0.5. Weights never exceed 1; otherwise the
# lot with the most harvests would dominate the estimate with its own crew-related noise.
_HALF_WEIGHT_HARVESTS = 5

# Half-width of a 95% confidence interval, in standard errors.
_Z_95 = 1.96


def with_task_kind(tasks: DataFrame) -> DataFrame:
    """Add a ``task_kind`` column, dropping tasks without a description.

    Descriptions are usually a standard phrase plus an optional remark, so the kind is the most
    frequent description that is a whole-word prefix of the task's own, ignoring case, accents and
    punctuation.
    """
    normalized_text = trim(
        regexp_replace(fold_case_and_accents("descripcion"), r"[^\p{L}\p{N}]+", " ")
    )
    description_counts = tasks.groupBy("descripcion").count()
    normalized = materialize(
        description_counts.withColumn("wording", normalized_text)
    ).filter("wording <> ''")
    wording_counts = normalized.groupBy("wording").sum("count")
    prefixes = normalized.withColumn(
        "words", expr("explode(sequence(1, size(split(wording, ' '))))")
    ).selectExpr("descripcion", "substring_index(wording, ' ', words) AS task_kind")
    task_kinds = (
        join_totals(
            prefixes, wording_counts.toDF("task_kind", "uses"), "task_kind", "left"
        )
        .groupBy("descripcion")
        .agg(expr("max_by(task_kind, (uses, -length(task_kind))) AS task_kind"))
    )
    return tasks.join(materialize(task_kinds), "descripcion")


def task_effect_on_yield(
    tasks: DataFrame, harvests: DataFrame, lots: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Estimate the change in harvest yield within ``horizon_days`` after each kind of task.

    ``yield_change`` is relative, so 0.05 means 5% more kilos per hectare. It is based on a weighted
    mean of within-lot differences in log yield. ``change_low`` and ``change_high`` give its 95%
    confidence interval, based on the variance between lots. An estimate requires at least one lot
    with harvests both inside and outside the exposure windows; an interval requires two.
    """
    comparisons = _compare_yield_by_lot(
        _daily_yield_residuals(harvests, lots),
        _build_exposure_windows(with_task_kind(tasks), horizon_days),
        horizon_days,
    )
    # Sum of squared weighted deviations from the mean, expanded so it can be computed in one pass.
    sum_of_squares = """sum(pow(vote * difference, 2)) - 2 * effect * sum(vote * vote * difference)
        + effect * effect * sum(vote * vote)"""
    std_error = "sqrt(greatest(disagreement, 0) * lots_compared / nullif(lots_compared - 1, 0)) / votes"
    effect = col("effect")
    margin = expr(std_error) * _Z_95
    return (
        comparisons.groupBy("task_kind")
        .agg(
            F.count("difference").alias("lots_compared"),
            F.sum("after").alias("harvests_after"),
            expr("exp(sum(log_yields) / sum(after)) AS typical_yield_after"),
            expr("nullif(sum(vote), 0) AS votes"),
            expr("sum(vote * difference) / votes AS effect"),
            expr(sum_of_squares).alias("disagreement"),
        )
        .select(
            "task_kind",
            "lots_compared",
            "harvests_after",
            "typical_yield_after",
            expm1(effect).alias("yield_change"),
            expm1(effect - margin).alias("change_low"),
            expm1(effect + margin).alias("change_high"),
        )
    )


def _compare_yield_by_lot(
    residuals: DataFrame, exposures: DataFrame, horizon_days: int
) -> DataFrame:
    """Compute the ``difference`` between exposed and unexposed harvests per task kind and lot."""
    # Bin the range join so each exposure window only matches the one or two periods it overlaps.
    periods = sequence(
        *(floor(col(day) / horizon_days) for day in ("task_day", "last_day"))
    )
    effective_n = col("after") * (1 - col("after") / col("lot_harvests"))
    return (
        residuals.withColumn("period", floor(col("day") / horizon_days))
        .join(exposures.withColumn("period", explode(periods)), ["id_lote", "period"])
        .filter("day > task_day AND day <= last_day")
        .groupBy("task_kind", "id_lote", "lot_harvests")
        .agg(
            F.sum("harvests").alias("after"),
            expr("sum(harvests * log_yield) AS log_yields"),
            expr("sum(harvests * surprise) AS surprises"),
        )
        .withColumn("difference", try_divide("surprises", effective_n))
        .withColumn("vote", effective_n / (effective_n + _HALF_WEIGHT_HARVESTS))
    )


def _daily_yield_residuals(harvests: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute log-yield residuals (``surprise``) per lot and day, net of lot and month effects."""
    daily = materialize(
        harvests.filter("fecha_cosecha IS NOT NULL AND kilos_cosechados > 0")
        .groupBy("id_lote", "fecha_cosecha")
        .agg(
            F.count("*").alias("harvests"),
            avg(ln("kilos_cosechados")).alias("log_kilos"),
        )
        .join(lots.filter("hectareas > 0"), "id_lote")
        .select(
            "id_lote",
            "harvests",
            unix_date("fecha_cosecha").alias("day"),
            month_index("fecha_cosecha").alias("month"),
            expr("log_kilos - ln(hectareas) AS log_yield"),
            col("log_kilos").alias("surprise"),
        )
    )
    # Demean twice: lots are harvested in different months, so one pass does not separate the lot
    # and month effects. A lot's area is constant and is absorbed by its fixed effect.
    lot_window = Window.partitionBy("id_lote")
    total = F.sum(expr("harvests * surprise"))
    count = F.sum("harvests")
    for _ in range(2):
        month_effect = interpolate(
            daily.groupBy("month").agg(total / count).collect(), col("month")
        )
        daily = daily.withColumn("surprise", col("surprise") - month_effect)
        daily = daily.withColumn(
            "surprise",
            col("surprise") - total.over(lot_window) / count.over(lot_window),
        )
    return daily.withColumn("lot_harvests", count.over(lot_window))


def _build_exposure_windows(tasks: DataFrame, horizon_days: int) -> DataFrame:
    """Build the exposure window that follows each task.

    A window is truncated at the lot's next task of the same kind to avoid double-counting harvests.
    """
    task_window = Window.partitionBy("id_lote", "task_kind").orderBy("task_day")
    next_task_day = lead("task_day").over(task_window)
    return (
        tasks.filter(all_not_null("id_lote", "fecha"))
        .select("id_lote", "task_kind", unix_date("fecha").alias("task_day"))
        .distinct()
        .withColumn("last_day", least(col("task_day") + horizon_days, next_task_day))
    )
