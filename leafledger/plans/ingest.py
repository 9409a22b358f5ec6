"""Apply a queue of insert statements to its target table, each statement atomically."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, when

from leafledger.integrity.gates import (
    validate_lines,
    get_violation_columns,
    with_errors,
)
from leafledger.integrity.keys import find_duplicate_keys
from leafledger.operators.concurrency import run_concurrently
from leafledger.operators.lineage import materialize
from leafledger.operators.ranking import number_matching_rows
from leafledger.plans.journal import (
    complete_pending_loads,
    get_journal_table,
    get_last_run,
    format_load_name,
    rejected_lines,
)
from leafledger.schema import Queue
from leafledger.sources import Database, Source
from leafledger.sources.narrowing import prune_by_keys


def apply_queue(
    database: Database,
    queue: Queue,
    lines: DataFrame,
    parents: Source | None = None,
    run: int = 1,
) -> None:
    """Validate the queued lines, assign keys to the valid statements and append them.

    One invalid line rejects its whole statement. New keys continue from the maximum stored key
    without gaps, in line order, and each new sale gets one audit row. Already processed lines are
    skipped, so the queue can be reapplied as it grows or after an interruption. Foreign keys are
    looked up in ``parents``, which defaults to the database itself. The journal records the load
    under the number ``run``, or under the next available one.

    Stored records are immutable, so a late-arriving invalid line cannot roll back the stored lines
    of its statement; ``leafledger.plans.half_applied`` lists such cases.
    """
    complete_pending_loads(database, queue.target)
    lines = lines.select(*queue.schema.names)
    processed = prune_by_keys(
        database.read(get_journal_table(queue)), "id_fila", lines.select("id_fila")
    )
    new_lines = lines.distinct().join(processed, "id_fila", "left_anti")
    validated, max_key = _validate_lines(database, queue, new_lines, parents)
    if validated.isEmpty():
        return

    rejected = None
    if queue.has_statements:
        rejected = prune_by_keys(
            rejected_lines(database, queue), "id_envio", validated.select("id_envio")
        )
    entries = _with_records(with_errors(validated, queue, rejected), queue, max_key)
    _write_journal(
        database, queue, entries, max(run, get_last_run(database, queue) + 1)
    )


def replay_rejected(
    database: Database, queue: Queue, parents: Source | None = None
) -> None:
    """Revalidate each rejected statement in full against the current tables.

    The lines are read from the journal, so the input queue is not needed. Statements that pass are
    stored and logged as usual, and the rest stay rejected with updated reasons. Only changed
    results are recorded, so a second replay is a no-op.
    """
    complete_pending_loads(database, queue.target)
    rejected = rejected_lines(database, queue)
    validated, max_key = _validate_lines(
        database, queue, rejected.select(*queue.schema.names), parents
    )
    results = with_errors(validated, queue).withColumn("reason", col("error.reason"))
    result_json = to_json(struct("reason", *get_violation_columns(validated))).alias(
        "finding"
    )
    previous = rejected.select("id_fila", result_json)
    changed = materialize(
        results.select("*", result_json).join(previous, previous.columns, "left_anti")
    )
    if not changed.isEmpty():
        entries = _with_records(changed, queue, max_key)
        _write_journal(
            database, queue, entries, get_last_run(database, queue) + 1, is_replay=True
        )


def _validate_lines(
    database: Database, queue: Queue, lines: DataFrame, parents: Source | None
) -> tuple[DataFrame, int]:
    """Return the lines with their row-level violations, and the maximum stored or requested key."""
    key, all_lines, duplicate_keys = queue.target.key, None, None
    if queue.brings_keys:
        lines = materialize(lines)
        processed = database.read(get_journal_table(queue)).select(*lines.columns)
        all_lines, conflict_candidates = lines.union(processed), prune_by_keys(
            processed, key, lines.select(key)
        )
        duplicate_keys = find_duplicate_keys(
            lines.union(conflict_candidates), database.read(queue.target), key
        )
    return run_concurrently(
        database.spark,
        lambda: materialize(
            validate_lines(lines, queue, parents or database, duplicate_keys)
        ),
        lambda: database.largest_key(queue.target, all_lines),
    )


def _write_journal(
    database: Database,
    queue: Queue,
    entries: DataFrame,
    run: int,
    is_replay: bool = False,
) -> None:
    entries = entries.withColumn("load_run", lit(run))
    database.append(get_journal_table(queue), entries, format_load_name(run, is_replay))
    complete_pending_loads(database, queue.target)


def _with_records(results: DataFrame, queue: Queue, max_key: int) -> DataFrame:
    """Add a ``record`` to each accepted line, using its explicit key or the next available one."""
    table = queue.target
    explicit_key = col(f"typed.{table.key}") if queue.brings_keys else lit(None)
    is_accepted = isnull("error")
    numbered = number_matching_rows(
        results, is_accepted & explicit_key.isNull(), "id_fila", "place"
    )
    record = struct(
        coalesce(explicit_key, col("place") + max_key).alias(table.key),
        *(f"typed.{field.name}" for field in table.values),
    )
    return numbered.withColumn("record", when(is_accepted, record))
