"""Load historical records under current rules, quarantining invalid rows and their dependents."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from leafledger.integrity.values import (
    any_of,
    is_future,
    is_too_long,
    cast_to_stored_type,
    canonicalize_enum_values,
)
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import union_all
from leafledger.operators.lineage import materialize
from leafledger.plans.loading import check_loadable
from leafledger.schema import (
    KEY_TYPE,
    RECORD_TABLES,
    TEXT_TYPE,
    DEPENDENCY_TIERS,
    Field,
    Table,
)
from leafledger.sources import Database, Folder

_LOAD_PREFIX = "screened-as-of-"
_REJECTION_FIELDS = (
    Field("reason", TEXT_TYPE),
    Field("root_table", TEXT_TYPE),
    Field("root_id", KEY_TYPE),
)


def get_quarantine_table(table: Table) -> Table:
    """Return the table holding rejected rows unchanged, with a ``reason`` and root-cause row."""
    return Table(f"{table.name}_refused", (*table.fields, *_REJECTION_FIELDS))


def load_with_quarantine(database: Database, source: Folder, as_of: date) -> None:
    """Load valid records and quarantine the rest, preserving referential integrity.

    Rejections cascade to child rows with one join per foreign key. A row's root cause is the row
    itself or, if only a parent is invalid, the root cause of its first rejected parent.

    Rerunning completes an interrupted load. A different ``as_of`` raises ``ValueError``, because
    stored validation results are immutable.
    """
    load_id = f"{_LOAD_PREFIX}{as_of.isoformat()}"
    for table in RECORD_TABLES:
        if conflicts := set(database.loads(get_quarantine_table(table))) - {load_id}:
            raise ValueError(
                f"{database.location} was screened as of another day: {min(conflicts)}"
            )
    check_loadable(database, source, RECORD_TABLES, load_id)
    validated: dict[Table, DataFrame] = {}

    def validate_table(table: Table) -> None:
        validated[table] = materialize(
            _with_rejection_reasons(source.read(table), table, validated, as_of)
        )

    def write_table(table: Table) -> None:
        database.append(
            get_quarantine_table(table),
            validated[table].filter("reason IS NOT NULL"),
            load_id,
        )
        accepted = validated[table].filter("reason IS NULL")
        database.append(table, canonicalize_enum_values(accepted, table), load_id)

    for tier in DEPENDENCY_TIERS:
        parallel_map(
            database.spark,
            validate_table,
            [table for table in tier if table in RECORD_TABLES],
        )
    parallel_map(database.spark, write_table, RECORD_TABLES)


def read_quarantined_rows(database: Database) -> DataFrame:
    """Return the table name, key, rejection reason and root cause of every quarantined row."""
    return union_all(
        database.read(get_quarantine_table(table)).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            *(field.name for field in _REJECTION_FIELDS),
        )
        for table in RECORD_TABLES
    )


def _with_rejection_reasons(
    df: DataFrame, table: Table, validated: dict[Table, DataFrame], as_of: date
) -> DataFrame:
    orphan_conditions = []
    inherited_root = lit(None)
    for field in (field for field in table.values if field.parent):
        alias = f"parent_{field.name}"
        parent_root = struct("root_table", "root_id").alias(alias)
        parents = validated[field.parent].select(
            col(field.parent.key).alias(field.name), parent_root
        )
        df = df.join(parents, field.name, "left")
        orphan_conditions.append(isnotnull(field.name) & isnull(alias))
        inherited_root = coalesce(
            inherited_root, when(isnotnull(f"{alias}.root_id"), col(alias))
        )
    direct_reason = (
        when(is_too_long(table.fields), "too_long")
        .when(
            any_of(cast_to_stored_type(f).isNull() for f in table.fields if f.allowed),
            "bad_role",
        )
        .when(is_future(table.fields, lit(as_of)), "future_date")
        .when(any_of(orphan_conditions), "missing_parent")
    )
    direct_root = struct(
        lit(table.name).alias("root_table"), col(table.key).alias("root_id")
    )
    return (
        df.withColumn("reason", direct_reason)
        .withColumn(
            "root", when(isnotnull("reason"), direct_root).otherwise(inherited_root)
        )
        .withColumn(
            "reason", coalesce("reason", when(isnotnull("root"), "parent_refused"))
        )
        .select(*table.columns, "reason", "root.*")
    )
