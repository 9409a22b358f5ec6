"""Sales audit log checks for missing, duplicate and late entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from leafledger.functions.dates import month_label, month_start, truncate_to_seconds
from leafledger.functions.measures import integer_divide
from leafledger.functions.nulls import all_not_null
from leafledger.operators.ordering import running_total
from leafledger.schema import INSERT_ACTION, TIMESTAMP_TYPE, TEXT_TYPE


def build_audit_columns(user: Column, timestamp: Column) -> list[Column]:
    """Build the audit log columns for a new sale, excluding the log's primary key."""
    return [
        col("id_ventas").alias("id_venta"),
        lit(INSERT_ACTION).alias("accion"),
        user.cast(TEXT_TYPE).alias("usuario"),
        truncate_to_seconds(timestamp.cast(TIMESTAMP_TYPE)).alias("fecha_hora"),
    ]


def get_insert_entries(audit_log: DataFrame) -> DataFrame:
    """Return the log entries for inserted sales, with the sale key renamed to ``id_ventas``."""
    inserts = audit_log.filter(col("accion") == INSERT_ACTION).filter(
        all_not_null("id_venta")
    )
    return inserts.withColumnRenamed("id_venta", "id_ventas")


def find_unlogged_sales(sales: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Find sales with no insert entry in the audit log."""
    return sales.join(_get_logged_keys(audit_log), "id_ventas", "left_anti")


def reconcile(sales: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Find sales that were not logged exactly once, and logged sales that do not exist."""
    log_stats = (
        get_insert_entries(audit_log)
        .groupBy("id_ventas")
        .agg(count("*").alias("log_rows"), F.min("fecha_hora").alias("first_logged"))
    )
    finding = (
        when(isnull("is_sale"), "no_sale")
        .when(isnull("log_rows"), "not_logged")
        .when(col("log_rows") > 1, "logged_repeatedly")
    )
    return (
        sales.withColumn("is_sale", lit(True))
        .join(log_stats, "id_ventas", "full")
        .select(
            col("id_ventas").alias("id_venta"),
            finding.alias("finding"),
            zeroifnull("log_rows").alias("log_rows"),
            "first_logged",
            "monto",
        )
        .filter(all_not_null("finding"))
    )


def summarize_entry_delays(
    sales: DataFrame, audit_log: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Summarize sale counts and sale-to-entry delays by user and entry month.

    A sale logged more than once is attributed to its earliest entry.
    """
    first_entries = (
        get_insert_entries(audit_log)
        .filter(all_not_null("fecha_hora"))
        .groupBy("id_ventas")
        .agg(F.min(struct("fecha_hora", "id_log", "usuario")).alias("entry"))
        .select(
            "id_ventas",
            "entry.usuario",
            col("entry.fecha_hora").cast("date").alias("day"),
        )
    )
    return (
        first_entries.join(sales, "id_ventas")
        .withColumn("delay", datediff("day", "fecha_venta"))
        .groupBy("usuario", month_start("day").alias("mes"))
        .agg(
            count("*").alias("sales_entered"),
            avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            count_if(col("delay") > late_after_days).alias("late_sales"),
        )
        .withColumn("mes", month_label("mes"))
    )


def sample_sales_for_review(
    sales: DataFrame, audit_log: DataFrame, interval: int = 50_000_000
) -> DataFrame:
    """Draw a monetary-unit sample of sales for manual review, flagging whether each was logged.

    Positive amounts are accumulated in key order, with a sampling point at the midpoint of each
    ``interval``. A sale is selected if its range of the running total contains a point, so
    selection is proportional to its amount.
    """

    def count_sample_points(running_amount: Column) -> Column:
        # Sampling points fall on whole amounts, so dropping the cents does not affect the count.
        return integer_divide(running_amount.cast("long") + interval // 2, interval)

    positive_sales = sales.filter("monto > 0").select("id_ventas", "monto")
    range_end = col("running_total").cast("decimal(24,2)")
    hits = count_sample_points(range_end) - count_sample_points(
        range_end - col("monto")
    )
    return (
        running_total(positive_sales, ["id_ventas"], "monto")
        .select(
            "id_ventas",
            "monto",
            range_end.alias("running_amount"),
            hits.cast("int").alias("hits"),
        )
        .filter("hits > 0")
        .join(
            _get_logged_keys(audit_log).withColumn("logged", lit(True)),
            "id_ventas",
            "left",
        )
        .fillna({"logged": False})
    )


def _get_logged_keys(audit_log: DataFrame) -> DataFrame:
    return get_insert_entries(audit_log).select("id_ventas").distinct()
