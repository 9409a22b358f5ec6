"""Detect statements that were partially applied because an invalid line arrived in a later run.

One invalid line rejects its whole statement, but stored records are immutable, so lines committed
by earlier runs remain and need manual correction. These statements can be found from a database's
journals or derived from the input and its arrival log. Neither method modifies stored rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, min_by

from leafledger.integrity.faults import STATEMENT_REJECTED
from leafledger.integrity.gates import validate_lines
from leafledger.integrity.keys import find_duplicate_keys
from leafledger.operators.joins import join_totals, union_all
from leafledger.operators.lineage import materialize
from leafledger.plans.journal import verdicts
from leafledger.plans.statement_journal import statement_journal
from leafledger.plans.statements import dry_run_statements
from leafledger.schema import (
    ARRIVALS,
    ARRIVAL_SOURCES,
    QUEUES,
    TABLES,
    TYPED_LINES,
    Queue,
    Table,
)
from leafledger.sources import Database, Folder

_QUEUES = [queue for queue in QUEUES if queue.has_statements]
_STATEMENT_KEY = ["source_table", "target_table", "id_envio"]


def find_half_applied(lines: DataFrame) -> DataFrame:
    """Return one row per statement with lines in a ``run`` before its first ``is_bad`` line.

    ``bad_run`` is the first run with an invalid line, and ``bad_line`` is the lowest invalid line
    ID in that run. ``lines_stored`` counts the lines of earlier runs, starting at ``first_run``,
    and ``lines_refused`` counts the rest.
    """
    run_stats = materialize(
        lines.groupBy(*_STATEMENT_KEY, "run").agg(
            count("*").alias("lines"),
            expr("min(if(is_bad, id_fila, NULL)) AS first_bad"),
        )
    )
    first_failures = (
        run_stats.filter("first_bad IS NOT NULL")
        .groupBy(_STATEMENT_KEY)
        .agg(
            F.min("run").alias("bad_run"), min_by("first_bad", "run").alias("bad_line")
        )
    )
    return (
        join_totals(run_stats, first_failures, _STATEMENT_KEY)
        .groupBy(first_failures.columns)
        .agg(
            F.min("run").alias("first_run"),
            expr("sum(if(run < bad_run, lines, 0)) AS lines_stored"),
            expr("sum(if(run < bad_run, 0, lines)) AS lines_refused"),
        )
        .filter("lines_stored > 0")
        .select(
            *_STATEMENT_KEY,
            "first_run",
            "bad_run",
            "bad_line",
            "lines_stored",
            "lines_refused"
        )
    )


def find_in_database(database: Database) -> DataFrame:
    """Find partially applied statements in the journals, using the load number as the run."""
    is_invalid = col("error.reason") != STATEMENT_REJECTED.reason
    queue_statuses = [
        _select_line_status(verdicts(database, queue), queue, is_invalid, "load_run")
        for queue in _QUEUES
    ]
    journals = (database.read(statement_journal(table)) for table in TABLES)
    statement_statuses = [
        _select_line_status(journal, TYPED_LINES, isnotnull("fault"), "load_run")
        for journal in journals
    ]
    return find_half_applied(
        union_all(queue_statuses + statement_statuses).withColumnRenamed(
            "load_run", "run"
        )
    )


def find_in_arrivals(source: Folder) -> DataFrame:
    """Find partially applied statements in an input folder, using first arrival dates as runs.

    A line is invalid if it would fail validation in a full load of its table. Lines with no
    recorded arrival are excluded.
    """
    dry_run_results = dry_run_statements(source, source.read(TYPED_LINES))
    statuses = [
        _select_line_status(_validate_queue(source, queue), queue, col("faulty"))
        for queue in _QUEUES
    ]
    statuses.append(
        _select_line_status(dry_run_results, TYPED_LINES, isnotnull("fault"))
    )
    source_columns = [
        col(column).alias(table.name) for column, table in ARRIVAL_SOURCES.items()
    ]
    first_arrivals = (
        source.read(ARRIVALS)
        .unpivot("fecha_corrida", source_columns, "source_table", "id_fila")
        .dropna()
        .groupBy("source_table", "id_fila")
        .agg(F.min("fecha_corrida").alias("run"))
    )
    return find_half_applied(
        union_all(statuses).join(first_arrivals, ["source_table", "id_fila"])
    )


def _validate_queue(source: Folder, queue: Queue) -> DataFrame:
    lines = source.read(queue).distinct()
    duplicate_keys = None
    if queue.brings_keys:
        duplicate_keys = find_duplicate_keys(
            lines, source.read(queue.target), queue.target.key
        )
    return validate_lines(lines, queue, source, duplicate_keys)


def _select_line_status(
    lines: DataFrame,
    source_table: Queue | Table,
    is_invalid: Column,
    *extra_columns: str
) -> DataFrame:
    target_name = (
        lit(source_table.target.name)
        if isinstance(source_table, Queue)
        else col("tabla")
    )
    table_columns = lit(source_table.name).alias("source_table"), target_name.alias(
        "target_table"
    )
    return lines.select(
        *table_columns,
        "id_envio",
        "id_fila",
        is_invalid.alias("is_bad"),
        *extra_columns
    )
