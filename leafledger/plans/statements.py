"""Apply batches of typed insert statements to any of the nine tables, each one atomically.

Parent tables are processed before their children, so a line can reference a record inserted by any
accepted line, regardless of submission order. Outcomes use the SQLSTATE codes that clients expect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, min_by, when

from leafledger.integrity.faults import FUTURE_DATE, TOO_LONG
from leafledger.integrity.keys import find_duplicate_keys, get_parent_keys
from leafledger.integrity.values import any_of, is_future, is_not_allowed, is_too_long
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import join_totals, union_all
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import add_row_numbers
from leafledger.plans.journal import complete_pending_loads
from leafledger.plans.statement_journal import (
    SUCCESS,
    get_payload_fields,
    statement_journal,
)
from leafledger.schema import (
    INPUT_TABLES,
    LINE_HEADER,
    TABLES,
    TEXT_TYPE,
    DEPENDENCY_TIERS,
    TYPED_LINES,
    Field,
    Table,
)
from leafledger.sources import Database, Folder, Source
from leafledger.sources.narrowing import prune_by_keys

# SQLSTATE codes for an unknown table, an invalid enum value and a constraint violation.
NO_SUCH_TABLE = "42S02"
NOT_ALLOWED = "01000"
CONSTRAINT_VIOLATION = "23000"

UNKNOWN_TABLE_LINES = Table(
    "misaddressed_lines", (*TYPED_LINES.fields, Field("sqlstate", TEXT_TYPE))
)


class StatementRejectedError(ValueError):
    """Raised when a statement fails validation. None of its rows are inserted."""

    def __init__(self, sqlstate: str):
        super().__init__(f"The statement was refused with SQLSTATE {sqlstate}")
        self.sqlstate = sqlstate


def apply_statements(database: Database, lines: DataFrame) -> None:
    """Validate and apply statements, each made up of the lines sharing ``tabla`` and ``id_envio``.

    A statement fails with the error of its first invalid line and inserts no data or audit rows.
    Explicit keys are preserved; missing keys are generated in line order, after the largest stored
    or requested key. Duplicate lines are dropped, and previously processed lines are skipped.
    """
    lines = union_all([database.read(UNKNOWN_TABLE_LINES, []), lines]).select(
        TYPED_LINES.columns
    )
    lines = materialize(lines.to(TYPED_LINES.schema).distinct())
    is_known = col("tabla").isin([table.name for table in TABLES])
    targets = {
        row[0] for row in lines.select(when(is_known, lines.tabla)).distinct().collect()
    }
    if None in targets:
        unmatched = lines.filter(~is_known.eqNullSafe(True))
        unmatched = unmatched.join(
            database.read(UNKNOWN_TABLE_LINES), "id_fila", "left_anti"
        )
        _write_journal(
            database,
            UNKNOWN_TABLE_LINES,
            unmatched.withColumn("sqlstate", lit(NO_SUCH_TABLE)),
        )

    def process_table(table: Table) -> None:
        complete_pending_loads(database, table)
        if table.name in targets:
            _process_table_statements(
                database, table, lines.filter(col("tabla") == table.name)
            )
            complete_pending_loads(database, table)

    for tier in DEPENDENCY_TIERS:
        parallel_map(database.spark, process_table, tier)


def insert_statement(database: Database, lines: DataFrame) -> DataFrame:
    """Apply one statement and return its per-line outcomes, or raise ``StatementRejectedError``."""
    apply_statements(database, lines)
    outcomes = statement_outcomes(database).join(lines, "id_fila", "left_semi")
    if rejected := outcomes.filter(col("sqlstate") != SUCCESS).first():
        raise StatementRejectedError(rejected.sqlstate)
    return outcomes


def statement_outcomes(database: Database) -> DataFrame:
    """Return ``id_fila``, ``tabla``, ``sqlstate`` and ``stored_key`` for every processed line."""
    journals = [UNKNOWN_TABLE_LINES, *map(statement_journal, TABLES)]
    lines = union_all(map(database.read, journals))
    return lines.select("id_fila", "tabla", "sqlstate", "stored_key")


def dry_run_statements(source: Folder, lines: DataFrame) -> DataFrame:
    """Return the outcomes ``apply_statements`` would produce on the source, without writing.

    Each distinct line for a known table has its header, ``fault``, ``sqlstate`` and ``stored_key``.
    """
    lines, keys = materialize(
        lines.select(TYPED_LINES.columns).distinct()
    ), _DryRunKeys(source)

    def dry_run_table(table: Table) -> None:
        table_lines = _select_input_columns(
            lines.filter(col("tabla") == table.name), table
        )
        validated = materialize(
            _with_validation_errors(table_lines, table_lines, table, keys)
        )
        keys.verdicts[table] = _with_statement_outcomes(
            validated, table_lines, table, keys
        )

    for tier in DEPENDENCY_TIERS:
        parallel_map(source.spark, dry_run_table, tier)
    columns = [field.name for field in LINE_HEADER] + [
        "fault",
        "sqlstate",
        "stored_key",
    ]
    return union_all(outcomes.select(columns) for outcomes in keys.verdicts.values())


class _DryRunKeys:
    """Key source for a dry run, combining existing keys with those of lines accepted so far."""

    def __init__(self, source: Folder):
        self.verdicts: dict[Table, DataFrame] = {}
        self._source = source

    def read(self, table: Table) -> DataFrame:
        keys = self._source.spark.range(0).toDF(table.key)
        if table in INPUT_TABLES:
            keys = self._source.read(table).select(table.key)
        if table in self.verdicts:
            keys = keys.union(self.verdicts[table].select("stored_key").dropna())
        return keys


def _select_input_columns(lines: DataFrame, table: Table) -> DataFrame:
    return lines.select(
        *(field.name for field in (*LINE_HEADER, *get_payload_fields(table)))
    )


def _process_table_statements(
    database: Database, table: Table, lines: DataFrame
) -> None:
    lines, processed = _select_input_columns(lines, table), database.read(
        statement_journal(table)
    )

    def prune_processed(column: str) -> DataFrame:
        return prune_by_keys(processed, column, lines.select(column))

    new_lines = lines.join(prune_processed("id_fila"), "id_fila", "left_anti")
    duplicate_candidates = lines.union(
        _select_input_columns(prune_processed(table.key), table)
    )
    validated = materialize(
        _with_validation_errors(new_lines, duplicate_candidates, table, database)
    )
    if not validated.isEmpty():
        all_lines = lines.union(_select_input_columns(processed, table))
        rejected = prune_processed("id_envio").filter(col("sqlstate") != SUCCESS)
        outcomes = _with_statement_outcomes(
            validated, all_lines, table, database, [rejected]
        )
        _write_journal(database, statement_journal(table), outcomes)


def _with_statement_outcomes(
    validated: DataFrame,
    all_lines: DataFrame,
    table: Table,
    key_source: Source | _DryRunKeys,
    previously_rejected: Sequence[DataFrame] = (),
) -> DataFrame:
    """Add the statement's ``sqlstate`` to each line, and a ``stored_key`` to accepted lines."""
    statement_errors = (
        union_all(
            [validated.withColumnRenamed("fault", "sqlstate"), *previously_rejected]
        )
        .filter("sqlstate IS NOT NULL")
        .groupBy("id_envio")
        .agg(min_by("sqlstate", "id_fila").alias("sqlstate"))
    )
    outcomes = join_totals(validated, statement_errors, "id_envio", "left").fillna(
        {"sqlstate": SUCCESS}
    )
    reserved_keys = (
        key_source.read(table).select(table.key).union(all_lines.select(table.key))
    )
    is_accepted = col("sqlstate") == SUCCESS
    key_col = col(table.key)
    needs_key = is_accepted & key_col.isNull()
    max_key = reserved_keys.agg(F.max(key_col)).first()[0] or 0
    numbered = add_row_numbers(
        outcomes.filter(needs_key), ["id_fila"], "stored_key", after=max_key
    )
    remaining = outcomes.filter(~needs_key).withColumn(
        "stored_key", when(is_accepted, key_col)
    )
    return numbered.unionByName(remaining)


def _with_validation_errors(
    lines: DataFrame,
    duplicate_candidates: DataFrame,
    table: Table,
    key_source: Source | _DryRunKeys,
) -> DataFrame:
    """Add a ``fault`` column with the SQLSTATE of each line's first error, or null if valid."""
    input_lines = lines
    fields = get_payload_fields(table)
    duplicate_keys = find_duplicate_keys(
        duplicate_candidates, key_source.read(table), table.key
    )
    lines = join_totals(lines, duplicate_keys, table.key, "left")
    violations: list[Column] = [expr("already_stored OR first_id_fila < id_fila")]
    for field in fields:
        if field.allowed:
            violations.append(isnull(field.name))
        elif field.parent:
            match_col = f"_found_{field.name}"
            parent_keys = get_parent_keys(field, key_source, input_lines).withColumn(
                match_col, lit(True)
            )
            lines = lines.join(parent_keys, field.name, "left")
            violations.append(isnotnull(field.name) & isnull(match_col))
    error_code = (
        when(is_too_long(fields), TOO_LONG.sqlstate)
        .when(is_not_allowed(fields), NOT_ALLOWED)
        .when(is_future(fields, col("recibido").cast("date")), FUTURE_DATE.sqlstate)
        .when(any_of(violations), CONSTRAINT_VIOLATION)
    )
    return lines.select(*input_lines.columns, error_code.alias("fault"))


def _write_journal(database: Database, journal: Table, outcomes: DataFrame) -> None:
    run_number = len(database.loads(journal)) + 1
    outcomes = outcomes.withColumn("load_run", lit(run_number))
    database.append(journal, outcomes, f"{journal.name}-{run_number:06d}")
