"""Impute missing sale amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    exp,
    lit,
    ln,
    median,
    percentile_approx,
    rint,
    when,
    zeroifnull,
)

from leafledger.functions.constants import interpolate
from leafledger.functions.dates import month_index
from leafledger.functions.nulls import all_not_null
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize

# Pseudo-count of market-price sales that shrinks each customer's premium towards zero.
_PRIOR_SALES = 0.25


def impute_sale_amounts(
    sales: DataFrame, deliveries: DataFrame, held_out_day: int = 15
) -> DataFrame:
    """Impute missing amounts for dated sales whose delivery has a positive weight.

    An estimate is the sale's equal share of the delivery's kilos, times the month's median price
    per kilo, times the customer's typical premium or discount. Priced sales on each month's
    ``held_out_day`` are excluded from training and also estimated, for validation.
    """
    delivery_shares = (
        sales.groupBy("id_entrega")
        .agg(count("*").alias("sharers"))
        .join(deliveries.filter("kilos_entregados > 0"), "id_entrega")
        .selectExpr("id_entrega", "sharers", "kilos_entregados / sharers AS kilos")
    )
    has_amount = coalesce(col("monto") > 0, lit(False))
    is_held_out = has_amount & (dayofmonth("fecha_venta") == held_out_day)
    sales_with_kilos = materialize(
        join_totals(
            sales.filter(all_not_null("fecha_venta")), delivery_shares, "id_entrega"
        ).select(
            "id_ventas",
            "id_cliente",
            "monto",
            "sharers",
            "kilos",
            month_index("fecha_venta").alias("month"),
            is_held_out.alias("held_out"),
            when(has_amount & ~is_held_out, ln(col("monto") / col("kilos"))).alias(
                "log_price"
            ),
        )
    )
    with_market_price = sales_with_kilos.withColumn(
        "going_price", _monthly_median_log_price(sales_with_kilos)
    )
    estimate = col("kilos") * exp(col("going_price") + zeroifnull("premium"))
    to_impute = with_market_price.filter("held_out OR monto IS NULL")
    return join_totals(
        to_impute, _estimate_customer_premiums(with_market_price), "id_cliente", "left"
    ).select("id_ventas", "held_out", "monto", estimate.alias("estimated_monto"))


def _monthly_median_log_price(sales: DataFrame) -> Column:
    """Return the median log price for each row's month, interpolating months with no prices.

    Rounding log prices to three decimals limits their cardinality, which bounds the median's memory
    use. One value per calendar month is collected to the driver.
    """
    medians = sales.groupBy("month").agg(median(rint(col("log_price") * 1000)) / 1000)
    return interpolate(medians.dropna().collect(), col("month"))


def _estimate_customer_premiums(sales: DataFrame) -> DataFrame:
    """Estimate each customer's premium over the market log price, as a median to resist outliers.

    The actual kilos are unknown for sales that share a delivery. Such sales enter the median only
    when the customer has no others, and carry little weight against the prior.
    """
    residual = col("log_price") - col("going_price")

    def approx_median(values: Column) -> Column:
        return (percentile_approx(values, 0.5) - percentile_approx(-values, 0.5)) / 2

    median_premium = coalesce(
        approx_median(when(col("sharers") == 1, residual)), approx_median(residual)
    )
    weighted_count = F.sum(F.pow("sharers", -3))
    return (
        sales.filter(all_not_null("log_price"))
        .groupBy("id_cliente")
        .agg(
            (median_premium * weighted_count / (weighted_count + _PRIOR_SALES)).alias(
                "premium"
            )
        )
    )
