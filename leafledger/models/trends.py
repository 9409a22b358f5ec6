"""Monthly harvest forecasts per location and yield trends per lot."""

from bisect import bisect_left
from collections import Counter
from datetime import date
from itertools import accumulate
from math import exp, log
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    make_date,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from leafledger.analytics.lots import aggregate_yearly_kilos
from leafledger.functions.constants import lookup_constant
from leafledger.functions.dates import MONTHS, month_label
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import normalize_text
from leafledger.operators.lineage import materialize

# Harvest count at which a location's own seasonality and the global seasonality get equal weight.
_SEASONALITY_PRIOR_HARVESTS = 5000

# Kilos are stored as longs, so cap forecasts at that range.
_MAX_LOG_VALUE = log(2**63)


def monthly_harvest_forecast(
    harvests: DataFrame, lots: DataFrame, year: int, decay: float = 0.6
) -> DataFrame:
    """Return forecast and actual kilos per location and month of ``year``, fitted on prior years.

    Each month's total across locations is projected at the median growth rate, then allocated by
    each location's historical ``share``, with each year weighted ``decay`` times the following one.
    A location's seasonality is shrunk toward the global pattern, less so as its history grows.
    """
    monthly = materialize(
        harvests.filter("fecha_cosecha IS NOT NULL AND kilos_cosechados > 0")
        .join(
            lots.select("id_lote", normalize_text("ubicacion").alias("place")).dropna(),
            "id_lote",
        )
        .withColumns(
            {"anio": F.year("fecha_cosecha"), "month": F.month("fecha_cosecha")}
        )
        .groupBy("place", "anio", "month")
        .agg(count("*").alias("harvests"), F.sum("kilos_cosechados").alias("kilos"))
    )
    history = monthly.filter(col("anio") < year)
    age = year - col("anio")
    totals = {
        row[:2]: row[2] for row in history.groupBy(age, "month").sum("kilos").collect()
    }
    by_age, by_month = Counter(), Counter()
    for (years_ago, month), kilos in totals.items():
        by_age[years_ago] += kilos * decay**years_ago
        by_month[month] += kilos
    cumulative_kilos = accumulate(
        by_age[years_ago] for years_ago in range(max(by_age, default=0) + 1)
    )
    global_seasonality = (
        by_month[month] / max(by_month.total(), 1) for month in MONTHS
    )

    weighted_kilos = F.sum(col("kilos") * F.pow(lit(decay), age))
    local_seasonality = (
        expr(f"sum(if(month = {month}, kilos, 0)) / sum(kilos)") for month in MONTHS
    )
    location_stats = history.groupBy("place").agg(
        try_divide(weighted_kilos, lookup_constant(cumulative_kilos, F.max(age))).alias(
            "share"
        ),
        (F.sum("harvests") / (F.sum("harvests") + _SEASONALITY_PRIOR_HARVESTS)).alias(
            "trust"
        ),
        array(*local_seasonality).alias("own_seasons"),
    )
    month, local_weight = col("month"), col("trust")
    seasonal_ratio = try_divide(
        get("own_seasons", month - 1), lookup_constant(global_seasonality, month - 1)
    )
    total_forecast = lookup_constant(_forecast_monthly_totals(totals, decay), month - 1)
    forecast = (
        total_forecast
        * col("share")
        * (local_weight * seasonal_ratio + 1 - local_weight)
    )
    return (
        location_stats.withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(monthly.filter(col("anio") == year), ["place", "month"], "left")
        .select(
            "place",
            month_label(make_date(lit(year), month, lit(1))).alias("mes"),
            zeroifnull("kilos").alias("actual_kilos"),
            zeroifnull(forecast).alias("forecast_kilos"),
        )
    )


def _forecast_monthly_totals(
    totals: dict[tuple[int, int], int], decay: float
) -> list[float]:
    """Forecast monthly kilos across all locations from totals keyed by ``(years_ago, month)``.

    Growth is the median year-over-year ratio for months present in consecutive years, so gaps and
    partial years are not mistaken for a trend. The forecast is one year ahead of the latest year
    with data. Each month's level is a median over all years, exponentially weighted by ``decay``.
    """
    yoy_ratios = [
        kilos / totals[y + 1, m]
        for (y, m), kilos in totals.items()
        if (y + 1, m) in totals
    ]
    growth = median(yoy_ratios or [1.0])
    min_age = min((years_ago for years_ago, _ in totals), default=0)
    forecasts = []
    for month in MONTHS:
        by_age = {y - min_age: kilos for (y, m), kilos in totals.items() if m == month}
        # Work in log space, since a year mistyped by centuries would otherwise overflow.
        log_projections = [
            (log(kilos) + log(growth) * (n + 1), decay**n)
            for n, kilos in by_age.items()
        ]
        forecasts.append(
            exp(min(_weighted_median(log_projections), _MAX_LOG_VALUE))
            if log_projections
            else 0.0
        )
    return forecasts


def _weighted_median(weighted_values: list[tuple[float, float]]) -> float:
    values, weights = zip(*sorted(weighted_values))
    return values[bisect_left(list(accumulate(weights)), sum(weights) / 2)]


def lot_yield_trend(harvests: DataFrame, lots: DataFrame, year: int) -> DataFrame:
    """Fit a linear trend to each lot's prior yearly kilos per hectare and project it to ``year``.

    Lots need at least three years of data. Area is constant per lot, so the regression is fitted
    to the exact kilos and divided by hectares afterwards.
    """
    history = harvests.filter(col("fecha_cosecha") < date(year, 1, 1))
    x = col("anio") - year
    trends = (
        aggregate_yearly_kilos(history.filter(all_not_null("kilos_cosechados")))
        .groupBy("id_lote")
        .agg(
            count("*").cast("int").alias("years_used"),
            regr_slope("kilos", x).alias("slope"),
            regr_intercept("kilos", x).alias("intercept"),
            when(F.min("kilos") < F.max("kilos"), regr_r2("kilos", x)).alias(
                "r_squared"
            ),
        )
        .filter("years_used >= 3")
    )
    return trends.join(lots.filter("hectareas > 0"), "id_lote").select(
        "id_lote",
        "years_used",
        (col("slope") / col("hectareas")).alias("slope"),
        (col("intercept") / col("hectareas")).alias(f"projected_{year}"),
        "r_squared",
    )
