"""End-to-end pipeline for one database: load, apply queues, build facts, backfill and publish."""

from datetime import date

from pyspark.sql import DataFrame

from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import union_all
from leafledger.plans.backfill import backfill_harvests, list_backfill_loads
from leafledger.plans.facts import FACT_INPUTS, yield_fact
from leafledger.plans.ingest import apply_queue
from leafledger.plans.loading import INITIAL_LOAD, load_database
from leafledger.plans.publishing import publish_reports
from leafledger.reports.sql_interface import create_functions, create_views
from leafledger.schema import (
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    QUEUES,
    SALE_QUEUE,
    TABLES,
    TASK_QUEUE,
    YIELD_FACT,
    Queue,
    Table,
)
from leafledger.sources import Database, Folder

# Queues in a chain run in order, because a line may reference a record from the previous queue.
_QUEUE_CHAINS = ((HARVEST_QUEUE, DELIVERY_QUEUE, SALE_QUEUE), (TASK_QUEUE,))


def run_all(database: Database, source: Folder, as_of: date, seed: int) -> None:
    """Bring the database, its views and its reports up to date with the input folder.

    Every step is idempotent, so an interrupted run can be restarted and a later run applies only
    newly queued lines. Input tables whose files have changed since they were loaded are rejected.
    """
    spark = database.spark
    parallel_map(spark, source.verify, QUEUES)
    load_database(database, source)

    def apply_chain(queues: tuple[Queue, ...]) -> None:
        for queue in queues:
            apply_queue(database, queue, source.read(queue))

    parallel_map(spark, apply_chain, _QUEUE_CHAINS)
    _rebuild_stale_fact(database)
    backfill_harvests(database, as_of, seed)
    publish_reports(database, f"{database.location}/reports", as_of)
    create_views(spark, database.namespace)
    create_functions(spark, database.namespace, as_of)


def run_summary(database: Database) -> DataFrame:
    """Return each table's initial row count, number of rows added since, and maximum key."""

    def summarize(table: Table) -> DataFrame:
        loads = set(database.loads(table))
        initial = database.read(table, loads & {INITIAL_LOAD}).selectExpr(
            table.key, "true AS first"
        )
        added = database.read(table, loads - {INITIAL_LOAD}).selectExpr(
            table.key, "false AS first"
        )
        return initial.union(added).selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(first) AS rows_loaded",
            "count_if(NOT first) AS rows_added",
            f"max({table.key}) AS max_key",
        )

    return union_all(map(summarize, TABLES))


def _rebuild_stale_fact(database: Database) -> None:
    """Rebuild the fact table from all stored rows if its inputs have new non-backfill loads.

    Backfilled placeholders are included because new records may reference them. A backfill alone
    does not trigger a rebuild, so a run restarted after its backfill produces the same facts.
    """
    backfill_loads = set(list_backfill_loads(database))
    loads_by_table = {
        table: set(database.loads(table)) - backfill_loads for table in FACT_INPUTS
    }
    input_loads = {
        f"{table.name}-{load}"
        for table, loads in loads_by_table.items()
        for load in loads
    }
    if not input_loads <= set(database.loads(YIELD_FACT)):
        database.replace(
            YIELD_FACT,
            yield_fact(*map(database.read, FACT_INPUTS)),
            absorbed=input_loads,
        )
