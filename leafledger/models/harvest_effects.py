"""Model harvest weight as the product of three effects: month of the year, lot and worker.

The effects are fitted to log kilos by backfitting. Each sweep sets every effect in turn to the
mean residual of the other two. Sweeps read one pre-aggregated row per (lot, worker) pair instead
of the individual harvests. Only the twelve month effects are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lit, ln, when, zeroifnull

from leafledger.functions.constants import lookup_constant
from leafledger.functions.dates import MONTHS
from leafledger.functions.nulls import all_not_null
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize


@dataclass(frozen=True)
class HarvestEffects:
    """Effects on log kilos: per month, ``lot_effect`` per lot and ``worker_effect`` per worker."""

    months: list[float]
    lots: DataFrame
    workers: DataFrame

    def predict(self, harvests: DataFrame) -> DataFrame:
        """Add ``predicted_kilos``. Unseen lots and workers are treated as average."""
        month_effect = lookup_constant(self.months, F.month("fecha_cosecha") - 1)
        kilos = exp(
            month_effect + zeroifnull("lot_effect") + zeroifnull("worker_effect")
        )
        return (
            join_totals(harvests, self.lots, "id_lote", "left")
            .join(self.workers, "id_personal", "left")
            .select(*harvests.columns, kilos.alias("predicted_kilos"))
        )


def fit_harvest_effects(
    harvests: DataFrame, sweeps: int, shrinkage: float = 0
) -> HarvestEffects:
    """Fit month, lot and worker effects, in that order, to dated harvests with positive kilos.

    ``shrinkage`` is a pseudo-count of average harvests added to every lot and worker, which
    regularises effects estimated from few observations.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed")
    training = harvests.filter(
        "fecha_cosecha IS NOT NULL AND kilos_cosechados > 0"
    ).withColumns({"month": F.month("fecha_cosecha"), "y": ln("kilos_cosechados")})
    totals = count("*").alias("n"), F.sum("y").alias("total")
    by_month = {
        row.month: row for row in training.groupBy("month").agg(*totals).collect()
    }
    counts = (expr(f"count_if(month = {month}) AS n_{month}") for month in MONTHS)
    pairs = materialize(
        training.groupBy("id_lote", "id_personal").agg(*totals, *counts)
    )

    month_effects = _estimate_month_effects(by_month, explained=[0.0] * len(MONTHS))
    effects = _update_effects(
        pairs, pairs.withColumn("worker_effect", lit(0.0)), month_effects, shrinkage
    )
    for _ in range(sweeps - 1):
        explained = effects.workers.selectExpr(
            *(f"sum(explained_{m})" for m in MONTHS)
        ).first()
        with_workers = pairs.join(effects.workers, "id_personal", "left")
        effects = _update_effects(
            pairs, with_workers, _estimate_month_effects(by_month, explained), shrinkage
        )
    return effects


def adjusted_harvester_ranking(harvests: DataFrame, sweeps: int = 10) -> DataFrame:
    """Estimate each worker's ``skill``; above 1 means more kilos than lot and month predict."""
    effects = fit_harvest_effects(
        harvests.filter(all_not_null("id_lote", "id_personal")), sweeps
    )
    return effects.workers.select(
        "id_personal", "harvests", exp("worker_effect").alias("skill")
    )


def predict_kilos(harvests: DataFrame, since: date) -> DataFrame:
    """Predict the weight of each harvest on or after ``since``, training only on earlier ones."""
    harvest_date = col("fecha_cosecha")
    effects = fit_harvest_effects(
        harvests.filter(harvest_date < since), sweeps=2, shrinkage=2
    )
    return effects.predict(harvests.filter(harvest_date >= since)).select(
        "id_cosechas", "kilos_cosechados", "predicted_kilos"
    )


def _estimate_month_effects(
    by_month: dict[int, Row], explained: Sequence[float]
) -> list[float]:
    """Return monthly mean residuals after lot and worker effects; unseen months get their mean."""
    observed = {
        month: (row.total - explained[month - 1]) / row.n
        for month, row in by_month.items()
    }
    return [observed.get(month, fmean(observed.values() or [0.0])) for month in MONTHS]


def _update_effects(
    pairs: DataFrame,
    pairs_with_workers: DataFrame,
    month_effects: list[float],
    shrinkage: float,
) -> HarvestEffects:
    """Update the lot effects, then use them to update the worker effects.

    The second pass also sums both effects' contribution to each month, which avoids a third pass.
    """
    # Use a lookup instead of inline literals so that every sweep reuses the same generated code.
    counts = [col(f"n_{month}") for month in MONTHS]
    seasonal = sum(
        n * lookup_constant(month_effects, when(n > 0, i).otherwise(0))
        for i, n in enumerate(counts)
    )
    pairs = pairs.withColumn("seasonal", seasonal)
    pairs_with_workers = pairs_with_workers.withColumn("seasonal", seasonal)

    def build_effect_sql(key: str, other_effect: str) -> str:
        residual = f"total - seasonal - n * zeroifnull({other_effect})"
        return f"if({key} IS NULL, 0, sum({residual}) / (sum(n) + {shrinkage}))"

    lots = pairs_with_workers.groupBy("id_lote").agg(
        expr(build_effect_sql("id_lote", "worker_effect")).alias("lot_effect")
    )
    worker_effect = build_effect_sql("id_personal", "lot_effect")
    explained = (
        f"sum(n_{m} * zeroifnull(lot_effect)) + sum(n_{m}) * worker_effect AS explained_{m}"
        for m in MONTHS
    )
    columns = ["sum(n) AS harvests", f"{worker_effect} AS worker_effect", *explained]
    per_worker = join_totals(pairs, lots, "id_lote", "left").groupBy("id_personal")
    return HarvestEffects(
        month_effects, lots, materialize(per_worker.agg(*map(expr, columns)))
    )
