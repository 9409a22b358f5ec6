"""Upsert queued deliveries by key, so a reweighed delivery replaces its existing record."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, max_by, struct, when

from leafledger.integrity.faults import ERROR_COLUMNS, MISSING_VALUE, first_violation
from leafledger.integrity.gates import validate_lines, get_violation_columns
from leafledger.operators.lineage import materialize
from leafledger.plans.journal import complete_pending_loads
from leafledger.schema import DELIVERIES, DELIVERY_QUEUE, TEXT_TYPE, Field, Table
from leafledger.sources import Database, Source

QUARANTINED_DELIVERIES = Table(
    "carga_entrega_unusable",
    (*DELIVERY_QUEUE.fields, *(Field(name, TEXT_TYPE) for name in ERROR_COLUMNS)),
)


def upsert_deliveries(
    database: Database, lines: DataFrame, parents: Source | None = None
) -> DataFrame:
    """Upsert the latest valid line for each delivery key. Nulls overwrite existing values.

    Lines are validated independently. Those with a missing key or a validation error are written
    once to ``QUARANTINED_DELIVERIES``. Returns the merged table with an ``action`` for each row:
    ``inserted``, ``updated`` or ``kept``.
    """
    complete_pending_loads(database, DELIVERIES)
    lines = lines.distinct()
    validated = materialize(validate_lines(lines, DELIVERY_QUEUE, parents or database))
    is_valid = expr("id_entrega IS NOT NULL AND NOT faulty")
    _quarantine_lines(database, validated.filter(~is_valid))

    upserts = materialize(
        validated.filter(is_valid)
        .groupBy("id_entrega")
        .agg(max_by("typed", struct("recibido", "id_fila")).alias("latest"))
        .select("latest.*")
    )
    existing = database.read(DELIVERIES)
    # Unlike a full outer join, this avoids shuffling the table when the upsert batch is small.
    database.replace(
        DELIVERIES, existing.join(upserts, "id_entrega", "left_anti").union(upserts)
    )

    upsert_keys = upserts.select("id_entrega")
    updated = existing.join(upsert_keys, "id_entrega", "left_semi").select(
        "id_entrega", lit("updated").alias("action")
    )
    actions = upsert_keys.join(updated, "id_entrega", "left").fillna(
        {"action": "inserted"}
    )
    return (
        database.read(DELIVERIES)
        .join(actions, "id_entrega", "left")
        .fillna({"action": "kept"})
    )


def _quarantine_lines(database: Database, invalid_lines: DataFrame) -> None:
    with_errors = (
        invalid_lines.withColumn(
            "key_fault", when(isnull("id_entrega"), MISSING_VALUE.reason)
        )
        .withColumn(
            "error",
            first_violation([*get_violation_columns(invalid_lines), "key_fault"]),
        )
        .select(*DELIVERY_QUEUE.schema.names, "error.*")
    )
    new_lines = with_errors.join(
        database.read(QUARANTINED_DELIVERIES), "id_fila", "left_anti"
    )
    database.append(QUARANTINED_DELIVERIES, new_lines, f"upsert-{uuid.uuid4().hex}")
