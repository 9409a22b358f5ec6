"""Per-table write-ahead journal of typed statements, replayed into the table and the audit log.

As with a queue journal, outcomes and keys are committed atomically, so any later run can replay
loads that have not been applied yet.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from leafledger.integrity.audit_log import build_audit_columns
from leafledger.integrity.values import canonicalize_enum_values
from leafledger.operators.ordering import add_row_numbers
from leafledger.schema import (
    ACCOUNT,
    AUDIT_LOG,
    KEY_TYPE,
    LINE_HEADER,
    SALES,
    TEXT_TYPE,
    Field,
    Table,
)
from leafledger.sources import Database

SUCCESS = "00000"


def get_payload_fields(table: Table) -> tuple[Field, ...]:
    """Return the payload fields of a table's lines. Sales also include the submitting account."""
    return (*table.fields, ACCOUNT) if table == SALES else table.fields


def statement_journal(table: Table) -> Table:
    """Return the journal table: each submitted line, its statement's ``sqlstate`` and ``stored_key``.

    ``fault`` is the SQLSTATE of the line's own error, and ``load_run`` numbers the table's loads.
    """
    outcome = Field("sqlstate", TEXT_TYPE), Field("stored_key", KEY_TYPE)
    metadata = Field("fault", TEXT_TYPE), Field("load_run", IntegerType())
    return Table(
        f"{table.name}_statements",
        (*LINE_HEADER, *get_payload_fields(table), *outcome, *metadata),
    )


def complete_pending_statements(database: Database, table: Table) -> None:
    """Replay every journaled load that writes to the table and has not been applied yet."""
    for target in (AUDIT_LOG, SALES) if table in (AUDIT_LOG, SALES) else (table,):
        if journaled_loads := set(database.loads(statement_journal(target))):
            for load_id in sorted(journaled_loads.difference(database.loads(target))):
                database.append(
                    target, _read_accepted_rows(database, target, load_id), load_id
                )
            if target == SALES:
                for load_id in sorted(
                    journaled_loads.difference(database.loads(AUDIT_LOG))
                ):
                    database.append(
                        AUDIT_LOG, _build_audit_rows(database, load_id), load_id
                    )


def _read_accepted_rows(database: Database, table: Table, load_id: str) -> DataFrame:
    lines = database.read(statement_journal(table), [load_id]).filter(
        col("sqlstate") == SUCCESS
    )
    return canonicalize_enum_values(
        lines.withColumn(table.key, col("stored_key")), table
    )


def _build_audit_rows(database: Database, load_id: str) -> DataFrame:
    audit_columns = build_audit_columns(col(ACCOUNT.name), col("recibido"))
    max_key = database.largest_key(
        AUDIT_LOG, database.read(statement_journal(AUDIT_LOG))
    )
    audit_rows = _read_accepted_rows(database, SALES, load_id).select(*audit_columns)
    return add_row_numbers(audit_rows, ["id_venta"], AUDIT_LOG.key, after=max_key)
