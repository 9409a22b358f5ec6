"""Approximate sales metrics that shuffle fixed-size sketches instead of raw sales rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from leafledger.analytics.supply_chain import join_harvests
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import normalize_text

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A single task merges all partial sketches for a year, so cap their number regardless of table size.
_MAX_PARTIAL_SKETCHES = 10_000


def estimate_amount_quantiles(sales: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per year.

    These are less sensitive to outliers than the mean. Each estimate is an observed amount, with
    a rank error of at most the row count divided by ``accuracy``.
    """
    estimates = percentile_approx("monto", list(QUANTILES.values()), accuracy)
    return (
        sales.filter(all_not_null("monto"))
        .coalesce(_MAX_PARTIAL_SKETCHES)
        .groupBy(year("fecha_venta").alias("anio"))
        .agg(count("*").alias("sale_count"), estimates.alias("estimates"))
        .select(
            "anio",
            "sale_count",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_customers_by_location(
    sales: DataFrame,
    deliveries: DataFrame,
    harvests: DataFrame,
    lots: DataFrame,
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate distinct customers per lot location and year; a null ``anio`` means all years.

    The all-years estimate merges the yearly HyperLogLog sketches, so sales are scanned only once.
    The standard error is 0.8% with 14 bits.
    """
    valid_sales = sales.filter(all_not_null("id_cliente", "fecha_venta"))
    return (
        join_harvests(valid_sales.join(deliveries, "id_entrega"), harvests)
        .join(
            lots.select("id_lote", normalize_text("ubicacion").alias("place")),
            "id_lote",
        )
        .groupBy("place", year("fecha_venta").alias("anio"))
        .agg(
            count("*").alias("sale_count"),
            hll_sketch_agg("id_cliente", sketch_bits).alias("buyers"),
        )
        .groupingSets([("place", "anio"), ("place",)], "place", "anio")
        .agg(
            F.sum("sale_count").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
    )


def find_frequent_customers(sales: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find customers that account for at least ``1 / inverse_support`` of a year's sale count.

    The frequent-items sketch never undercounts, so there are no false negatives. It is sized to
    overcount by at most half the threshold, so no customer below half the threshold is returned.
    """
    candidates = call_function(
        "approx_top_k",
        "id_cliente",
        lit(2 * inverse_support),
        lit(10 * inverse_support),
    )
    return (
        sales.filter(all_not_null("id_cliente", "fecha_venta"))
        .coalesce(_MAX_PARTIAL_SKETCHES)
        .groupBy(year("fecha_venta").alias("anio"))
        .agg(count("*").alias("year_sales"), candidates.alias("candidates"))
        .select(
            "anio",
            "year_sales",
            inline("candidates").alias("id_cliente", "estimated_sales"),
        )
        .filter(col("estimated_sales") * inverse_support >= col("year_sales"))
        .select("anio", "id_cliente", "year_sales", "estimated_sales")
    )
