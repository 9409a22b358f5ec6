"""Read-only audits that report rule violations in stored records and queued lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    year,
    zeroifnull,
)

from leafledger.functions.nulls import all_not_null
from leafledger.functions.parsing import parse
from leafledger.integrity.faults import FUTURE_DATE
from leafledger.integrity.gates import validate_lines, with_errors
from leafledger.integrity.keys import find_duplicate_keys, find_orphans
from leafledger.integrity.values import violation_reason
from leafledger.operators.joins import join_totals, union_all
from leafledger.operators.lineage import materialize
from leafledger.schema import DATE_TYPE, HARVESTS, KEY_TYPE, ROLE, SALES, Queue, Table
from leafledger.sources import Source


def find_future_harvests(lines: DataFrame) -> DataFrame:
    """Find queued harvests dated after their received date, with each statement's line count."""
    future_lines = (
        lines.withColumn("fecha_cosecha", parse(col("fecha_cosecha"), DATE_TYPE))
        .select(
            "id_fila",
            "id_envio",
            "fecha_cosecha",
            datediff("fecha_cosecha", col("recibido").cast(DATE_TYPE)).alias(
                "days_ahead"
            ),
        )
        .filter("days_ahead > 0")
        .distinct()
    )
    line_counts = lines.groupBy("id_envio").agg(
        count_distinct("id_fila").alias("statement_lines")
    )
    return join_totals(future_lines, line_counts, "id_envio").select(
        *future_lines.columns,
        "statement_lines",
        lit(FUTURE_DATE.sqlstate).alias("sqlstate"),
        lit(FUTURE_DATE.message).alias("message"),
    )


def find_orphan_rows(df: DataFrame, table: Table | Queue, source: Source) -> DataFrame:
    """Return one row for each foreign key of a record or queued line that has no stored parent."""
    foreign_keys = [field for field in table.values if field.parent]
    if isinstance(table, Queue):
        # Deduplicate first: doing it after the joins would force them to use one task per key,
        # even for skewed keys.
        df = df.select(table.key, *(field.name for field in foreign_keys)).distinct()
    return union_all(
        find_orphans(df, field, source).select(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            col(table.key).alias("row_id"),
            col(field.name).alias("missing_key"),
        )
        for field in foreign_keys
    )


def find_role_violations(workers: DataFrame) -> DataFrame:
    """Find workers whose role is ``missing`` or ``unknown``, adding that as a ``reason`` column."""
    return workers.withColumn("reason", violation_reason(ROLE)).filter(
        all_not_null("reason")
    )


def find_type_violations(lines: DataFrame, queue: Queue) -> DataFrame:
    """Return one row for each queued value that violates its column's type or length limit."""
    field_checks = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.name).alias("raw_value"),
            violation_reason(field).alias("reason"),
        )
        for field in queue.values
        if field.type != KEY_TYPE
    ]
    return (
        lines.select(
            lit(queue.name).alias("table_name"), "id_fila", inline(array(*field_checks))
        )
        .filter(all_not_null("reason"))
        .distinct()
    )


def dry_run_queue_load(lines: DataFrame, queue: Queue, source: Source) -> DataFrame:
    """Count the lines and statements that a load would accept or reject, by reason."""
    duplicate_keys = None
    if queue.brings_keys:
        duplicate_keys = find_duplicate_keys(
            lines, source.read(queue.target), queue.target.key
        )
    statement_key = "id_envio" if queue.has_statements else "id_fila"
    validated = validate_lines(
        lines.dropDuplicates(["id_fila"]), queue, source, duplicate_keys
    )
    line_counts = materialize(
        validated.groupBy(statement_key, "faults", "faulty").count()
    )
    return (
        with_errors(line_counts, queue)
        .groupBy(
            lit(queue.name).alias("table_name"),
            coalesce("error.reason", lit("accepted")).alias("verdict"),
            "error.sqlstate",
        )
        .agg(
            F.sum("count").alias("lines"),
            count_distinct(statement_key).alias("statements"),
        )
    )


def find_duplicate_records(df: DataFrame, table: Table) -> DataFrame:
    """Find records whose non-key values match a record with a lower key, using null-safe equality.

    Each duplicate has its group's lowest key as ``original_id`` and the group size as ``copies``.
    """
    keyed_records = df.select(table.key, struct(*table.columns[1:]).alias("entry"))
    duplicate_groups = (
        keyed_records.groupBy("entry")
        .agg(F.min(table.key).alias("original_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_totals(keyed_records, duplicate_groups, "entry")
        .filter(col(table.key) != col("original_id"))
        .select(table.key, "original_id", "copies", "entry.*")
    )


def find_duplicate_harvests(harvests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find duplicate harvests and count the deliveries to reassign from each to its original."""
    delivery_counts = deliveries.groupBy(col("id_cosecha").alias("id_cosechas")).count()
    return (
        find_duplicate_records(harvests, HARVESTS)
        .join(delivery_counts, "id_cosechas", "left")
        .withColumn("deliveries", zeroifnull("count"))
        .select(
            "id_cosechas", "original_id", "copies", "kilos_cosechados", "deliveries"
        )
    )


def summarize_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Count duplicate sales and sum the overstated spend by customer and year."""
    return (
        find_duplicate_records(sales, SALES)
        .groupBy("id_cliente", year("fecha_venta").alias("anio"))
        .agg(
            count("*").alias("surplus_sales"), F.sum("monto").alias("overstated_amount")
        )
    )


def find_date_order_anomalies(
    lots: DataFrame,
    workers: DataFrame,
    harvests: DataFrame,
    deliveries: DataFrame,
    sales: DataFrame,
) -> DataFrame:
    """Find records dated before the planting, hiring, harvest or delivery they depend on."""
    rules = {
        "harvest_before_planting": (
            harvests.select("id_cosechas", "id_lote", "fecha_cosecha"),
            lots.select("id_lote", "fecha_plantacion"),
        ),
        "harvest_before_hiring": (
            harvests.select("id_cosechas", "id_personal", "fecha_cosecha"),
            workers.select("id_personal", "fecha_inicio"),
        ),
        "delivery_before_harvest": (
            deliveries.select("id_entrega", "id_cosecha", "fecha_entrega"),
            harvests.select("id_cosechas", "fecha_cosecha"),
        ),
        "sale_before_delivery": (
            sales.select("id_ventas", "id_entrega", "fecha_venta"),
            deliveries.select("id_entrega", "fecha_entrega"),
        ),
    }
    return union_all(
        child_df.toDF("row_id", "parent_id", "day")
        .join(parent_df.toDF("parent_id", "parent_day"), "parent_id")
        .filter("day < parent_day")
        .select(
            lit(rule_name).alias("rule_name"),
            "row_id",
            "parent_id",
            datediff("parent_day", "day").alias("days_early"),
        )
        for rule_name, (child_df, parent_df) in rules.items()
    )
