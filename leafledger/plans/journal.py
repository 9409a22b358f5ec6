"""The queue journal: a write-ahead log of each line's validation result.

Spark has no multi-table transactions, but every sale must have an audit row. A load therefore
first writes all its results and new keys to the journal atomically. Records and audit rows are
then copied from the journal, so any later writer can complete an interrupted load.

A replay appends new results for rejected lines, which supersede the earlier ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when
from pyspark.sql.types import IntegerType, StructField, StructType

from leafledger.functions.nulls import all_not_null
from leafledger.integrity.audit_log import build_audit_columns, get_insert_entries
from leafledger.integrity.faults import ERROR_COLUMNS
from leafledger.operators.joins import clear_partitioning_metadata
from leafledger.plans.statement_journal import complete_pending_statements
from leafledger.schema import (
    AUDIT_LOG,
    KEY_TYPE,
    QUEUES,
    SALE_QUEUE,
    SALES,
    TEXT_TYPE,
    Field,
    Queue,
    Table,
)
from leafledger.sources import Database
from leafledger.sources.stored import is_rewrite

_LOAD_PREFIX = "queue-"
_REPLAY_SUFFIX = "-replay"


def get_journal_table(queue: Queue) -> Table:
    """Return the journal table definition: each raw line with its ``error`` or new ``record``.

    ``faults`` holds the failure reason for each invalid column. ``place`` is a 1-based row number
    over the lines that were assigned a key in one ``load_run``.
    """
    return Table(
        f"{queue.name}_journal",
        (
            *queue.fields,
            Field("load_run", IntegerType()),
            Field("faults", _string_schema(*(field.name for field in queue.values))),
            Field("error", _string_schema(*ERROR_COLUMNS)),
            Field("place", KEY_TYPE),
            Field("record", queue.target.schema),
        ),
    )


def format_load_name(run: int, is_replay: bool = False) -> str:
    """Return a run's load name, shared by the journal, the target table and the audit log."""
    return f"{_LOAD_PREFIX}{run:06d}{_REPLAY_SUFFIX * is_replay}"


def get_last_run(database: Database, queue: Queue) -> int:
    """Return the latest run number in the journal, or 0 if there is none."""
    return max(
        map(_parse_run_number, database.loads(get_journal_table(queue))), default=0
    )


def verdicts(database: Database, queue: Queue) -> DataFrame:
    """Return the latest journal entry for each line."""
    journal = database.read(get_journal_table(queue))
    replay_loads = _list_replay_loads(database, queue)
    if not replay_loads:
        return journal
    replays_by_line = database.read(get_journal_table(queue), replay_loads).groupBy(
        "id_fila"
    )
    with_latest_run = journal.join(
        replays_by_line.agg(F.max("load_run").alias("latest_run")), "id_fila", "left"
    )
    return with_latest_run.filter("latest_run IS NULL OR latest_run = load_run").drop(
        "latest_run"
    )


def accepted_lines(
    database: Database, queue: Queue, loads: list[str] | None = None
) -> DataFrame:
    """Return the journal entries for accepted lines."""
    key = f"record.{queue.target.key}"
    return database.read(get_journal_table(queue), loads).filter(isnotnull(key))


def rejected_lines(database: Database, queue: Queue) -> DataFrame:
    """Return the raw rejected lines with reason, SQLSTATE, message and per-column violations."""
    rejected = verdicts(database, queue).filter(all_not_null("error.reason"))
    return rejected.select(*queue.schema.names, "load_run", "error.*", "faults")


def added_records(database: Database, queue: Queue) -> DataFrame:
    """Read the records the queue added to its target table, with ``id_fila`` as first column."""
    key = queue.target.key
    lines = accepted_lines(database, queue).select("id_fila", f"record.{key}")
    records = read_queue_loads(database, queue, queue.target)
    return lines.join(records, key).select("id_fila", *queue.target.columns)


def read_queue_loads(database: Database, queue: Queue, table: Table) -> DataFrame:
    """Read the table's loads that may contain rows from the queue, skipping all other files."""
    journal_loads = database.loads(get_journal_table(queue))
    loads = [
        load
        for load in database.loads(table)
        if load in journal_loads or is_rewrite(load)
    ]
    return database.read(table, loads)


def sales_load_status(database: Database) -> DataFrame:
    """Count the stored sales and audit rows for each accepted sale line.

    Both counts are 1 unless a load was interrupted and has not been completed yet.
    """
    lines = accepted_lines(database, SALE_QUEUE).select(
        "id_fila", "load_run", "record.id_ventas"
    )
    sale_counts = (
        read_queue_loads(database, SALE_QUEUE, SALES)
        .groupBy("id_ventas")
        .agg(F.max("monto").alias("monto"), count("*").alias("sale_rows"))
    )
    audit_counts = (
        get_insert_entries(read_queue_loads(database, SALE_QUEUE, AUDIT_LOG))
        .groupBy("id_ventas")
        .agg(count("*").alias("log_rows"))
    )
    return (
        lines.join(sale_counts, "id_ventas", "left")
        .join(audit_counts, "id_ventas", "left")
        .select(*lines.columns, "monto", "sale_rows", "log_rows")
        .fillna(0, ["sale_rows", "log_rows"])
    )


def sale_outcomes(database: Database) -> DataFrame:
    """Return each sale line's outcome: ``loaded``, ``recovered`` by a replay, or ``rejected``.

    The key and amount come from the stored sale, and ``id_log`` from its audit row.
    """
    is_replayed = col("load_run").isin(
        list(map(_parse_run_number, _list_replay_loads(database, SALE_QUEUE)))
    )
    outcome = when(isnull("id_ventas"), "rejected").when(is_replayed, "recovered")
    sales = read_queue_loads(database, SALE_QUEUE, SALES).select("id_ventas", "monto")
    audit_log = read_queue_loads(database, SALE_QUEUE, AUDIT_LOG).withColumnRenamed(
        "id_venta", "id_ventas"
    )
    return (
        verdicts(database, SALE_QUEUE)
        .select("id_fila", "id_envio", "load_run", "record.id_ventas")
        .join(
            clear_partitioning_metadata(sales.join(audit_log, "id_ventas", "left")),
            "id_ventas",
            "left",
        )
        .withColumn("outcome", outcome.otherwise("loaded"))
        .select("id_fila", "id_envio", "outcome", "id_ventas", "monto", "id_log")
    )


def complete_pending_loads(database: Database, table: Table) -> None:
    """Complete every interrupted load into the table from its journal.

    Call this before writing to the table, because pending loads have keys reserved in it.
    """
    complete_pending_statements(database, table)
    for queue in QUEUES:
        if queue.target == table or (queue.target, table) == (SALES, AUDIT_LOG):
            for load in _list_missing_loads(database, queue, queue.target):
                records = accepted_lines(database, queue, [load]).select("record.*")
                database.append(queue.target, records, load)
            if queue.target == SALES:
                for load in _list_missing_loads(database, queue, AUDIT_LOG):
                    database.append(
                        AUDIT_LOG, _build_audit_rows(database, queue, load), load
                    )


def _parse_run_number(load: str) -> int:
    return int(load.removeprefix(_LOAD_PREFIX).removesuffix(_REPLAY_SUFFIX))


def _list_replay_loads(database: Database, queue: Queue) -> list[str]:
    return [
        load
        for load in database.loads(get_journal_table(queue))
        if load.endswith(_REPLAY_SUFFIX)
    ]


def _list_missing_loads(database: Database, queue: Queue, table: Table) -> list[str]:
    return sorted(
        set(database.loads(get_journal_table(queue))) - set(database.loads(table))
    )


def _build_audit_rows(database: Database, queue: Queue, load: str) -> DataFrame:
    sales = accepted_lines(database, queue, [load]).select("*", "record.id_ventas")
    return sales.select(
        (col("place") + database.largest_key(AUDIT_LOG)).alias("id_log"),
        *build_audit_columns(col("usuario"), col("recibido")),
    )


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, TEXT_TYPE) for name in names])
