"""Job entry points that run the integrity audits on a folder of tables and queues."""

from pyspark.sql import DataFrame, SparkSession

from leafledger.integrity import audit_log, audits, keys, stored_tables
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import union_all
from leafledger.schema import (
    AUDIT_LOG,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    LOTS,
    QUEUES,
    SALES,
    TABLES,
    WORKERS,
    Queue,
)
from leafledger.sources import Database, Folder, read_tables


def future_harvests(spark: SparkSession, folder: str) -> DataFrame:
    """Find queued harvests that would be rejected for having a future date."""
    return audits.find_future_harvests(Folder(spark, folder).read(HARVEST_QUEUE))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find delivery primary keys that loading the queue would duplicate."""
    lines, deliveries = read_tables(spark, folder, DELIVERY_QUEUE, DELIVERIES)
    return keys.find_duplicate_keys(lines, deliveries, DELIVERIES.key)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the queues and their target tables."""
    source = Folder(spark, folder)
    tables = [*(queue.target for queue in QUEUES), *QUEUES]
    return union_all(
        audits.find_orphan_rows(source.read(table), table, source) for table in tables
    )


def role_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find workers whose role is not one of the four allowed values."""
    violations = audits.find_role_violations(Folder(spark, folder).read(WORKERS))
    return violations.select("id_personal", "nombre_completo", "rol", "reason")


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find queued dates, numbers and strings that violate their column's type or length limit."""
    source = Folder(spark, folder)
    return union_all(
        audits.find_type_violations(source.read(queue), queue) for queue in QUEUES
    )


def audit_database(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the database in the folder for invalid keys, overlong strings and orphaned facts."""
    database = Database(spark, folder)
    return stored_tables.audit_tables({table: database.read(table) for table in TABLES})


def queue_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report what loading each queue into the current tables would accept and reject, by reason."""
    source = Folder(spark, folder)

    def dry_run(queue: Queue) -> DataFrame:
        return audits.dry_run_queue_load(source.read(queue), queue, source)

    return union_all(parallel_map(spark, dry_run, QUEUES))


def double_entered_harvests(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate harvests entered under a different primary key."""
    return audits.find_duplicate_harvests(
        *read_tables(spark, folder, HARVESTS, DELIVERIES)
    )


def double_entered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much duplicate sales overstate each customer's yearly spend."""
    return audits.summarize_duplicate_sales(Folder(spark, folder).read(SALES))


def date_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find records dated before their parent record."""
    tables = read_tables(spark, folder, LOTS, WORKERS, HARVESTS, DELIVERIES, SALES)
    return audits.find_date_order_anomalies(*tables)


def audit_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find discrepancies between the sales table and its audit log."""
    return audit_log.reconcile(*read_tables(spark, folder, SALES, AUDIT_LOG))


def audit_entry_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize sale entry delays by user and month."""
    return audit_log.summarize_entry_delays(
        *read_tables(spark, folder, SALES, AUDIT_LOG)
    )


def sales_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample sales in proportion to their amount for manual review."""
    return audit_log.sample_sales_for_review(
        *read_tables(spark, folder, SALES, AUDIT_LOG)
    )
