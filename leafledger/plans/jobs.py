"""Entry points for the write jobs, which run on an input folder of tables and queues.

Each job uses the database at ``location``, or a new one in the shared scratch folder. It first
copies the tables that it modifies, unless they are already stored. The input is never written to.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from leafledger.defaults import AS_OF, SEED
from leafledger.operators.lineage import new_scratch_path
from leafledger.plans import (
    compaction,
    cycle,
    facts,
    half_applied,
    loading,
    publishing,
    quarantine,
    statements,
)
from leafledger.plans.backfill import backfill_harvests
from leafledger.plans.ingest import apply_queue, replay_rejected
from leafledger.plans.insert import repair_audit_log
from leafledger.plans.journal import added_records, read_queue_loads, sale_outcomes
from leafledger.plans.migration import migrate
from leafledger.plans.upsert import upsert_deliveries
from leafledger.schema import (
    AUDIT_LOG,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    SALE_QUEUE,
    SALES,
    TASK_QUEUE,
    TASKS,
    TYPED_LINES,
    WORKERS,
    YIELD_FACT,
    Queue,
    Table,
)
from leafledger.sources import Database, Folder, Source, StoredOrInput
from leafledger.sources.csv_files import export_csv, import_csv


def full_run(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Load all tables, apply all queues, build the fact table, backfill and publish the reports."""
    database = Database(spark, location)
    cycle.run_all(database, Folder(spark, folder), as_of, seed)
    return cycle.run_summary(database)


def database_load(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Create the nine tables, copy the existing records, and return table statistics."""
    database = Database(spark, location)
    loading.load_database(database, Folder(spark, folder))
    return loading.table_statistics(database)


def migrate_database(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the database at ``folder`` in place and return the workers not quarantined."""
    database = Database(spark, folder)
    migrate(database)
    return database.read(WORKERS)


def compact_database(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the database at ``folder`` in place by key and return each row's file."""
    database = Database(spark, folder)
    compaction.compact_tables(database)
    return compaction.rows_by_file(database)


def load_with_new_keys(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Copy all records with new sequential keys and return each sale's foreign key chain."""
    database = Database(spark, location)
    loading.load_renumbered(database, Folder(spark, folder))
    return loading.renumbered_sales(database)


def quarantine_cascade(
    spark: SparkSession, folder: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Load the valid records and return the quarantined ones, each with its root-cause row."""
    database = Database(spark, location)
    quarantine.load_with_quarantine(database, Folder(spark, folder), as_of)
    return quarantine.read_quarantined_rows(database)


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map the harvest keys to sequential keys in date order."""
    return loading.assign_keys_by_date(Folder(spark, folder).read(HARVESTS))


def append_harvests(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the valid statements in the harvest queue and return the new harvests."""
    return added_records(
        _load_and_apply_queue(spark, folder, location, HARVEST_QUEUE), HARVEST_QUEUE
    )


def append_deliveries(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the valid statements in the delivery queue and return the new deliveries."""
    return added_records(
        _load_and_apply_queue(spark, folder, location, DELIVERY_QUEUE), DELIVERY_QUEUE
    )


def append_sales_audited(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the valid statements in the sales queue and return each new sale with its audit row."""
    database = _load_and_apply_queue(spark, folder, location, SALE_QUEUE, AUDIT_LOG)
    audit_log = read_queue_loads(database, SALE_QUEUE, AUDIT_LOG)
    sales = added_records(database, SALE_QUEUE)
    return sales.join(audit_log, col("id_ventas") == col("id_venta")).drop("id_venta")


def replay_rejected_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Load queued sales, then deliveries, and recover the sales rejected for a missing delivery."""
    database = _load_and_apply_queue(
        spark, folder, location, SALE_QUEUE, AUDIT_LOG, DELIVERIES
    )
    _load_and_apply_queue(spark, folder, database.location, DELIVERY_QUEUE)
    replay_rejected(
        database, SALE_QUEUE, StoredOrInput(database, Folder(spark, folder))
    )
    return sale_outcomes(database)


def register_tasks(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Insert the valid lines in the task queue and return the new tasks."""
    return added_records(
        _load_and_apply_queue(spark, folder, location, TASK_QUEUE), TASK_QUEUE
    )


def insert_all_or_nothing(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply typed statements to any of the nine tables and return each line's SQLSTATE and key."""
    database = Database(spark, location)
    source = Folder(spark, folder)
    source.verify(TYPED_LINES)
    loading.load_database(database, source)
    statements.apply_statements(database, source.read(TYPED_LINES))
    return statements.statement_outcomes(database)


def half_applied_statements(spark: SparkSession, folder: str) -> DataFrame:
    """List statements partially applied because an invalid line arrived in a later nightly run."""
    return half_applied.find_in_arrivals(Folder(spark, folder))


def half_applied_in_database(spark: SparkSession, folder: str) -> DataFrame:
    """List the partially applied statements in the database at ``folder``."""
    return half_applied.find_in_database(Database(spark, folder))


def delivery_upsert(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Upsert the delivery queue into the deliveries by key and return the merged table."""
    database, source = _prepare_database(spark, folder, location, DELIVERIES)
    return upsert_deliveries(database, source.read(DELIVERY_QUEUE), parents=source)


def audit_log_repair(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: date = AS_OF,
    user: str = "repair",
) -> DataFrame:
    """Append and return audit rows for sales missing from the audit log."""
    database, source = _prepare_database(spark, folder, location, AUDIT_LOG)
    return repair_audit_log(
        database, source.read(SALES), user, datetime.combine(as_of, time())
    )


def yield_fact(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Rebuild the yield fact table from all sales."""
    database, source = _prepare_database(spark, folder, location)
    database.replace(YIELD_FACT, facts.yield_fact(*map(source.read, facts.FACT_INPUTS)))
    return database.read(YIELD_FACT)


def yield_fact_bucketed(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Rebuild the yield fact table from deliveries and harvests bucketed by key.

    The first run buckets both tables. Later runs shuffle neither until new rows are added.
    """
    database, _ = _prepare_database(spark, folder, location, DELIVERIES, HARVESTS)
    compaction.bucket_tables(database, [DELIVERIES, HARVESTS])
    return yield_fact(spark, folder, database.location)


def yield_fact_refresh(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    since: date = date(2024, 1, 1),
) -> DataFrame:
    """Merge the sales dated on or after ``since`` into the yield fact table.

    If the fact table does not exist yet, it is first built from the earlier and undated sales.
    """
    database, source = _prepare_database(spark, folder, location)
    sales, *other_inputs = map(source.read, facts.FACT_INPUTS)
    is_new = coalesce(col("fecha_venta") >= since, lit(False))
    if not database.loads(YIELD_FACT):
        database.replace(
            YIELD_FACT, facts.yield_fact(sales.filter(~is_new), *other_inputs)
        )
    return facts.refresh_yield_fact(
        database, sales.filter(is_new), sales, *other_inputs
    ).select(
        "id_hecho",
        "id_lote",
        "action",
        "fecha_proceso",
        "total_kilos_cosechados",
        "total_monto_venta",
        "rendimiento_por_hectarea",
    )


def seasonal_backfill(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    as_of: date = AS_OF,
    seed: int = SEED,
) -> DataFrame:
    """Backfill monthly placeholder harvests for every lot and return them."""
    database, source = _prepare_database(spark, folder, location, HARVESTS)
    return backfill_harvests(database, as_of, seed, parents=source)


def publish_reports(
    spark: SparkSession, folder: str, location: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Write the six standard reports and return their control totals."""
    location = location or new_scratch_path(spark, "reports")
    return publishing.publish_reports(Folder(spark, folder), location, as_of)


def load_then_monthly_report(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Apply the harvest queue and return the resulting changes to the stored monthly report."""
    database, source = _prepare_database(spark, folder, location, HARVESTS)
    publishing.update_monthly_report(database)
    apply_queue(database, HARVEST_QUEUE, source.read(HARVEST_QUEUE), parents=source)
    return publishing.update_monthly_report(database)


def task_csv_roundtrip(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Export the field tasks to a new folder of CSV files and read them back."""
    location = location or new_scratch_path(spark, "tasks-csv")
    export_csv(Folder(spark, folder).read(TASKS), TASKS, location)
    return import_csv(spark, TASKS, location)


def _prepare_database(
    spark: SparkSession, folder: str, location: str | None, *tables: Table
) -> tuple[Database, Source]:
    database = Database(spark, location)
    source = Folder(spark, folder)
    loading.load_tables(database, source, *tables)
    return database, StoredOrInput(database, source)


def _load_and_apply_queue(
    spark: SparkSession,
    folder: str,
    location: str | None,
    queue: Queue,
    *also_changed: Table
) -> Database:
    Folder(spark, folder).verify(queue)
    database, source = _prepare_database(
        spark, folder, location, queue.target, *also_changed
    )
    apply_queue(database, queue, source.read(queue), parents=source)
    return database
