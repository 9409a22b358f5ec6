"""Lot production analytics: yields, rankings, trends and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_position,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    split,
    when,
    year,
    zeroifnull,
)

from leafledger.functions.dates import (
    MONTHS,
    PEAK_MONTHS,
    month_label,
    month_index,
    month_start,
)
from leafledger.functions.measures import kilos_per_hectare, safe_divide
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import normalize_text
from leafledger.schema import TOTAL_TYPE


def aggregate_yearly_kilos(harvests: DataFrame) -> DataFrame:
    """Count ``harvests`` and sum ``kilos`` by ``id_lote`` and ``anio``."""
    return harvests.groupBy("id_lote", year("fecha_cosecha").alias("anio")).agg(
        count("*").alias("harvests"), F.sum("kilos_cosechados").alias("kilos")
    )


def lot_yield_by_year(harvests: DataFrame, lots: DataFrame) -> DataFrame:
    """Compute kilos per hectare by lot and year, compared with the previous calendar year."""
    previous_year_window = (
        Window.partitionBy("id_lote").orderBy("anio").rangeBetween(-1, -1)
    )
    yield_change = col("rendimiento") - col("previous_rendimiento")
    return (
        aggregate_yearly_kilos(harvests.filter(all_not_null("fecha_cosecha")))
        .join(lots, "id_lote")
        .select(
            "id_lote", "anio", "kilos", kilos_per_hectare("kilos").alias("rendimiento")
        )
        .withColumn(
            "previous_rendimiento", F.max("rendimiento").over(previous_year_window)
        )
        .withColumn("rendimiento_change", yield_change.cast(TOTAL_TYPE))
    )


def top_lots_per_location(
    harvests: DataFrame, lots: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` lots by yield per location and year, breaking ties by lowest lot id.

    Spark applies the rank limit within each partition before shuffling by location and year.
    """
    valid_lots = lots.filter("hectareas > 0").withColumn(
        "place", normalize_text("ubicacion")
    )
    rank_window = Window.partitionBy("place", "anio").orderBy(
        desc("rendimiento"), "id_lote"
    )
    return (
        aggregate_yearly_kilos(
            harvests.filter(all_not_null("fecha_cosecha", "kilos_cosechados"))
        )
        .join(valid_lots, "id_lote")
        .withColumn("rendimiento", kilos_per_hectare("kilos"))
        .withColumn("yield_rank", row_number().over(rank_window))
        .filter(col("yield_rank") <= top_n)
        .select("place", "anio", "yield_rank", "id_lote", "kilos", "rendimiento")
    )


def production_rollup(harvests: DataFrame, lots: DataFrame) -> DataFrame:
    """Roll up production by province, town and year, with subtotals and a grand total.

    ``depth`` is the number of columns a row is grouped by. It distinguishes a subtotal from a
    group whose province, town or year is null in the data.
    """
    parts = split("ubicacion", ",", 2)
    lot_locations = lots.select(
        "id_lote",
        normalize_text(get(parts, 1)).alias("province"),
        normalize_text(get(parts, 0)).alias("town"),
    )
    rollup_cols = ["province", "town", "anio"]
    return (
        aggregate_yearly_kilos(harvests)
        .join(lot_locations, "id_lote")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("harvests").alias("harvests"),
            count_distinct("id_lote").alias("lots"),
            F.sum("kilos").alias("kilos"),
        )
        .select("depth", *rollup_cols, "harvests", "lots", "kilos")
    )


def lot_monthly_trend(harvests: DataFrame) -> DataFrame:
    """Return gap-filled monthly kilos per lot, with a rolling 12-month sum and prior-year value."""
    lot_window = Window.partitionBy("id_lote").orderBy("month")
    months_to_next = lead(month_index("month")).over(lot_window) - month_index("month")
    gap_filled = (
        harvests.filter(all_not_null("id_lote", "fecha_cosecha"))
        .groupBy("id_lote", month_start("fecha_cosecha").alias("month"))
        .agg(F.sum("kilos_cosechados").alias("kilos"))
        .withColumn("gap", zeroifnull(months_to_next - 1))
        .withColumn("ahead", explode(sequence(lit(0), "gap")))
        .select(
            "id_lote",
            add_months("month", "ahead").alias("month"),
            zeroifnull(when(col("ahead") == 0, col("kilos"))).alias("kilos"),
        )
    )
    return gap_filled.select(
        "id_lote",
        month_label("month").alias("mes"),
        "kilos",
        F.sum("kilos").over(lot_window.rowsBetween(-11, 0)).alias("kilos_12_months"),
        lag("kilos", 12).over(lot_window).alias("kilos_year_before"),
    )


def seasonal_profile(harvests: DataFrame) -> DataFrame:
    """Pivot each lot's kilos by month of the year, adding its best month and peak-season share."""
    month_cols = {month: f"kilos_{month:02d}" for month in MONTHS}
    monthly_kilos = array(*month_cols.values())
    total_kilos = expr(" + ".join(month_cols.values()))
    peak_kilos = expr(" + ".join(month_cols[month] for month in PEAK_MONTHS))
    monthly_sums = (
        expr(f"sum(if(month = {month}, kilos_cosechados, 0)) AS {name}")
        for month, name in month_cols.items()
    )
    return (
        harvests.filter(all_not_null("id_lote", "fecha_cosecha", "kilos_cosechados"))
        .withColumn("month", F.month("fecha_cosecha"))
        .groupBy("id_lote")
        .agg(*monthly_sums)
        .withColumn(
            "best_month",
            array_position(monthly_kilos, array_max(monthly_kilos)).cast("int"),
        )
        .withColumn(
            "peak_share", when(total_kilos > 0, safe_divide(peak_kilos, total_kilos))
        )
    )
