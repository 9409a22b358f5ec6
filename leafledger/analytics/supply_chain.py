"""Supply chain analytics: weights, revenue and lead times from harvest through delivery to sale."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    every,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    year,
    zeroifnull,
)

from leafledger.functions.dates import month_label, month_start
from leafledger.functions.measures import safe_divide, integer_divide
from leafledger.functions.nulls import all_not_null
from leafledger.operators.joins import join_totals, union_all
from leafledger.operators.lineage import materialize
from leafledger.operators.skew import has_hot_key, sum_by_key, estimate_num_partitions
from leafledger.schema import TOTAL_TYPE

# Age bands for unsold deliveries, mapped to their inclusive upper bound in days.
AGE_BANDS = {"up_to_30": 30, "31_to_90": 90, "91_to_365": 365}


def join_harvests(df: DataFrame, harvests: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` to ``harvests`` on its ``id_cosecha`` foreign key."""
    return df.join(harvests, col("id_cosecha") == col("id_cosechas"), how)


def sale_traceability(
    sales: DataFrame,
    deliveries: DataFrame,
    harvests: DataFrame,
    lots: DataFrame,
    workers: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Left-join each sale to its customer and origin, to support recalls and claims."""
    enriched_sales = (
        join_harvests(sales.join(deliveries, "id_entrega", "left"), harvests, "left")
        .join(lots.withColumn("lot_found", lit(True)), "id_lote", "left")
        .join(workers.withColumn("worker_found", lit(True)), "id_personal", "left")
        .join(customers.withColumn("customer_found", lit(True)), "id_cliente", "left")
    )
    return enriched_sales.select(
        "id_ventas",
        "fecha_venta",
        "monto",
        col("nombre").alias("nombre_cliente"),
        "fecha_entrega",
        "id_cosechas",
        "fecha_cosecha",
        "nombre_lote",
        "ubicacion",
        col("nombre_completo").alias("nombre_cosechero"),
        expr("(lot_found AND worker_found AND customer_found) IS TRUE").alias(
            "fully_traced"
        ),
    )


def harvest_delivery_balance(
    harvests: DataFrame, deliveries: DataFrame, sales: DataFrame
) -> DataFrame:
    """Reconcile each harvest with its delivered kilos and sales revenue."""
    num_partitions = estimate_num_partitions(harvests, deliveries, sales)
    delivery_totals = _join_sales_totals(
        deliveries, sales, num_partitions, "left"
    ).select(
        col("id_cosecha").alias("id_cosechas"),
        lit(1).alias("deliveries"),
        col("kilos_entregados").alias("kilos_delivered"),
        "sale_count",
        "revenue",
    )
    is_skewed = has_hot_key(deliveries, "id_cosecha", num_partitions)
    harvest_totals = sum_by_key(
        delivery_totals, "id_cosechas", num_partitions, is_skewed
    )
    kilos_missing = col("kilos_cosechados") - col("kilos_delivered")
    status = (
        when(isnull("deliveries"), "undelivered")
        .when(kilos_missing.isNull(), "unknown")
        .when(kilos_missing > 0, "short")
        .when(kilos_missing < 0, "over")
        .otherwise("balanced")
    )
    balance = harvests.repartition(num_partitions, "id_cosechas").join(
        harvest_totals, "id_cosechas", "left"
    )
    return balance.select(
        "id_cosechas",
        "kilos_cosechados",
        zeroifnull("deliveries").alias("deliveries"),
        "kilos_delivered",
        kilos_missing.alias("kilos_missing"),
        zeroifnull("sale_count").alias("sale_count"),
        col("revenue").cast(TOTAL_TYPE).alias("revenue"),
        status.alias("status"),
    )


def transport_loss_by_lot(harvests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute kilos lost in transit per lot and harvest year, for harvests with complete weights."""
    delivered_totals = (
        deliveries.groupBy("id_cosecha")
        .agg(
            F.sum("kilos_entregados").alias("kilos_delivered"),
            every(isnotnull("kilos_entregados")).alias("all_weighed"),
        )
        .filter("all_weighed")
    )
    return (
        join_harvests(
            delivered_totals,
            harvests.filter("id_lote IS NOT NULL AND kilos_cosechados > 0"),
        )
        .groupBy("id_lote", year("fecha_cosecha").alias("anio"))
        .agg(
            count("*").alias("harvests"),
            F.sum("kilos_cosechados").alias("kilos_harvested"),
            F.sum("kilos_delivered").alias("kilos_delivered"),
        )
        .withColumn("kilos_lost", col("kilos_harvested") - col("kilos_delivered"))
        .withColumn("loss_share", safe_divide("kilos_lost", "kilos_harvested"))
    )


def unsold_delivery_ageing(
    harvests: DataFrame, deliveries: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate deliveries with no matching sale by source lot (null if unknown) and age band."""
    age_days = datediff(lit(as_of), "fecha_entrega")
    age_band = when(age_days.isNull(), "undated")
    for label, max_days in AGE_BANDS.items():
        age_band = age_band.when(age_days <= max_days, label)
    unsold = deliveries.join(
        sales.select("id_entrega").distinct(), "id_entrega", "left_anti"
    )
    return (
        join_harvests(unsold, harvests, "left")
        .groupBy("id_lote", age_band.otherwise("over_365").alias("age_band"))
        .agg(
            count("*").alias("deliveries"),
            F.sum("kilos_entregados").alias("kilos"),
            F.min("fecha_entrega").alias("oldest_delivery"),
        )
    )


def monthly_price_per_kilo(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute revenue per kilo by delivery month, for sold deliveries with no null sale amounts."""
    valid_deliveries = deliveries.filter(
        "fecha_entrega IS NOT NULL AND kilos_entregados > 0"
    )
    monthly_prices = materialize(
        _join_sales_totals(
            valid_deliveries, sales, estimate_num_partitions(deliveries, sales)
        )
        .filter("unpriced = 0")
        .groupBy(month_start("fecha_entrega").alias("mes"))
        .agg(
            count("*").alias("deliveries"),
            F.sum("kilos_entregados").alias("kilos"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
        .withColumn("price_per_kilo", safe_divide("revenue", "kilos"))
    )
    previous_prices = monthly_prices.selectExpr(
        "add_months(mes, 1) AS mes", "price_per_kilo AS previous_price"
    )
    return (
        monthly_prices.join(previous_prices, "mes", "left")
        .withColumn(
            "ratio_to_previous", safe_divide("price_per_kilo", "previous_price")
        )
        .withColumn("mes", month_label("mes"))
        .drop("previous_price")
    )


def yield_fact_by_dimensions(
    harvests: DataFrame, deliveries: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build an additive fact table of sales and kilos by lot, customer, worker and year.

    Each harvest's kilos are allocated pro rata across its sales with a positive amount, truncated
    to whole kilos. The remainder goes to the sale with the lowest id, so the total is preserved.
    """
    buyer = struct("id_cliente", year("fecha_venta").alias("anio"))
    harvest_sales = (
        sales.filter("monto > 0")
        .join(deliveries, "id_entrega")
        .select("id_cosecha", "id_ventas", "monto", buyer.alias("buyer"))
    )
    harvest_totals = harvest_sales.groupBy("id_cosecha").agg(
        F.sum("monto").alias("harvest_monto"),
        F.min("id_ventas").alias("first_sale"),
        struct(
            min_by("buyer.id_cliente", "id_ventas").alias("id_cliente"),
            min_by("buyer.anio", "id_ventas").alias("anio"),
        ).alias("first_buyer"),
    )

    def build_allocation(buyer_col: str, kilos: Column, amount: Column) -> Column:
        return struct(
            col(buyer_col).alias("buyer"), kilos.alias("kilos"), amount.alias("monto")
        )

    # Allocate all kilos to the first sale, then subtract each other sale's share from it. This
    # assigns the remainder without a second per-harvest aggregation and join.
    kilos = col("kilos_cosechados")
    amount = col("monto")
    share = integer_divide(kilos * amount, col("harvest_monto"))
    allocations = when(
        col("id_ventas") == col("first_sale"),
        array(build_allocation("buyer", kilos, amount)),
    ).otherwise(
        array(
            build_allocation("buyer", share, amount),
            build_allocation("first_buyer", -share, lit(None)),
        )
    )
    return (
        join_totals(
            harvest_sales, join_harvests(harvest_totals, harvests), "id_cosecha"
        )
        .select("id_lote", "id_personal", inline(allocations))
        .groupBy("id_lote", "buyer.id_cliente", "id_personal", "buyer.anio")
        .agg(
            count("monto").alias("sale_count"),
            F.sum("kilos").alias("kilos_allocated"),
            F.sum("monto").alias("total_monto_venta"),
        )
    )


def lot_stock_balance(harvests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute kilos in, kilos out and the running balance per lot and day with stock movements."""
    incoming = harvests.selectExpr(
        "id_lote", "fecha_cosecha AS fecha", "kilos_cosechados AS kilos_in"
    )
    outgoing = join_harvests(deliveries, harvests).selectExpr(
        "id_lote", "fecha_entrega AS fecha", "kilos_entregados AS kilos_out"
    )
    running_window = Window.partitionBy("id_lote").orderBy("fecha")
    return (
        union_all(df.filter(all_not_null(*df.columns)) for df in (incoming, outgoing))
        .groupBy("id_lote", "fecha")
        .agg(
            zeroifnull(F.sum("kilos_in")).alias("kilos_in"),
            zeroifnull(F.sum("kilos_out")).alias("kilos_out"),
        )
        .withColumn(
            "balance", F.sum(col("kilos_in") - col("kilos_out")).over(running_window)
        )
    )


def lead_times(
    harvests: DataFrame, deliveries: DataFrame, sales: DataFrame
) -> DataFrame:
    """Compute days from harvest to delivery and to sale per harvest month, counting each sale once.

    Percentiles are exact and are computed from a histogram of sales by lead time in days.
    """
    histogram = (
        join_harvests(sales.join(deliveries, "id_entrega"), harvests)
        .filter(all_not_null("fecha_venta", "fecha_entrega", "fecha_cosecha"))
        .groupBy(
            month_start("fecha_cosecha").alias("mes"),
            datediff("fecha_venta", "fecha_cosecha").alias("days"),
        )
        .agg(
            count("*").alias("sales"),
            F.sum(datediff("fecha_entrega", "fecha_cosecha")).alias("delivery_days"),
        )
    )
    month_window = Window.partitionBy("mes")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("sales").over(month_window.orderBy("days")),
            "of": F.sum("sales").over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("of") * percent, col("days")))

    return (
        cumulative_counts.groupBy("mes")
        .agg(
            F.sum("sales").alias("sale_count"),
            safe_divide(F.sum("delivery_days"), F.sum("sales")).alias(
                "mean_days_to_delivery"
            ),
            percentile(50).alias("median_days_to_sale"),
            percentile(90).alias("p90_days_to_sale"),
            F.max("days").alias("max_days_to_sale"),
        )
        .withColumn("mes", month_label("mes"))
    )


def _join_sales_totals(
    deliveries: DataFrame, sales: DataFrame, num_partitions: int, how: str = "inner"
) -> DataFrame:
    """Join deliveries to their sales totals using ``num_partitions`` partitions."""
    totals = _aggregate_sales_by_delivery(sales, num_partitions)
    return deliveries.repartition(num_partitions, "id_entrega").join(
        totals, "id_entrega", how
    )


def _aggregate_sales_by_delivery(sales: DataFrame, num_partitions: int) -> DataFrame:
    measures = sales.select(
        "id_entrega",
        lit(1).alias("sale_count"),
        col("monto").alias("revenue"),
        isnull("monto").cast("int").alias("unpriced"),
    )
    return sum_by_key(
        measures,
        "id_entrega",
        num_partitions,
        has_hot_key(sales, "id_entrega", num_partitions),
    )
