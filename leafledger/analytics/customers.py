"""Customer analytics: spend, retention, payment methods and deduplication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    regexp_replace,
    when,
    zeroifnull,
)

from leafledger.functions.dates import month_label, month_index, month_start
from leafledger.functions.measures import safe_divide
from leafledger.functions.nulls import all_not_null
from leafledger.functions.text import normalize_text
from leafledger.operators.graphs import connected_components
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import running_total
from leafledger.operators.similarity import build_one_edit_edges
from leafledger.reports.standard import customer_totals, mean_sale
from leafledger.schema import TOTAL_TYPE


def get_vip_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with an above-average (VIP) sale, with their VIP and overall totals."""
    is_vip = col("vip")
    return (
        sales.withColumn("vip", col("monto") > mean_sale(sales).scalar())
        .groupBy("id_cliente")
        .agg(
            count_if(is_vip).alias("vip_sales"),
            F.sum(when(is_vip, col("monto"))).alias("vip_amount"),
            F.max(when(is_vip, col("fecha_venta"))).alias("last_vip_date"),
            count("*").alias("total_compras"),
            F.sum("monto").alias("total_invertido"),
        )
        .filter("vip_sales > 0")
        .join(customers, "id_cliente")
        .select(
            "id_cliente",
            "nombre",
            "vip_sales",
            "vip_amount",
            "last_vip_date",
            "total_compras",
            "total_invertido",
        )
    )


def classify_customers_abc(
    sales: DataFrame, customers: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with positive spend and assign ABC classes by cumulative revenue share.

    A customer is in class A if higher-ranked customers account for less than ``a_percent`` of
    total spend, in class B if they account for less than ``b_percent``, and in class C otherwise.
    """
    customer_spend = (
        customer_totals(sales)
        .filter("total_invertido > 0")
        .join(customers, "id_cliente", "left_semi")
        .select("id_cliente", "total_invertido")
    )
    ranked = running_total(
        customer_spend, [desc("total_invertido"), "id_cliente"], "total_invertido"
    )
    preceding_x100 = (col("running_total") - col("total_invertido")) * 100
    total = col("grand_total")
    abc_class = (
        when(preceding_x100 < total * a_percent, "A")
        .when(preceding_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "id_cliente",
        "total_invertido",
        col("position").alias("spend_rank"),
        safe_divide("running_total", total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def build_customer_cohorts(sales: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase month and compute monthly retention."""
    first_month = F.min("month").over(Window.partitionBy("id_cliente"))
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return (
        sales.filter(all_not_null("id_cliente", "fecha_venta"))
        .groupBy("id_cliente", month_start("fecha_venta").alias("month"))
        .agg(F.sum("monto").alias("revenue"))
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            month_label("cohort").alias("cohort"),
            (month_index("month") - month_index("cohort")).alias("months_since"),
            "cohort_size",
            "active_customers",
            safe_divide("active_customers", "cohort_size").alias("retention"),
            "revenue",
        )
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Aggregate sales by year and normalized payment method."""
    year = F.year("fecha_venta")
    method_totals = sales.groupBy(
        year.alias("anio"), normalize_text("metodo_pago").alias("payment_method")
    ).agg(
        count("*").alias("sale_count"),
        F.sum("monto").alias("revenue"),
        count_distinct("id_cliente").alias("customers"),
    )
    # Use a join: payment methods are free text, so a per-year window partition would be unbounded.
    yearly_counts = sales.groupBy(year).count().toDF("year", "year_sales")
    return join_totals(method_totals, yearly_counts, expr("anio <=> year")).select(
        *method_totals.columns,
        safe_divide("sale_count", "year_sales").alias("share_of_sales")
    )


def resolve_master_ids(customers: DataFrame) -> DataFrame:
    """Map each customer to a ``master_id``, the lowest id among customers with matching names.

    Names match if they are at most one edit apart, ignoring case, accents and spacing. Matching
    is transitive. Customers without a name are never matched.
    """
    normalized = customers.select(
        "id_cliente",
        regexp_replace(normalize_text("nombre"), " {2,}", " ").alias("name"),
    )
    name_nodes = materialize(
        normalized.dropna().groupBy("name").agg(F.min("id_cliente").alias("node"))
    )
    components = connected_components(build_one_edit_edges(name_nodes, "node", "name"))
    return normalized.join(
        name_nodes.join(components, "node", "left"), "name", "left"
    ).select(
        "id_cliente", coalesce("component", "node", "id_cliente").alias("master_id")
    )


def merge_duplicate_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer with the master id, size and sales totals of its duplicate group."""
    members = materialize(
        resolve_master_ids(customers).join(customer_totals(sales), "id_cliente", "left")
    )
    group_totals = members.groupBy("master_id").agg(
        count("*").alias("group_size"),
        zeroifnull(F.sum("total_compras")).alias("group_sales"),
        F.sum("total_invertido").cast(TOTAL_TYPE).alias("group_spend"),
    )
    return join_totals(members, group_totals, "master_id").select(
        "id_cliente", *group_totals.columns
    )
