"""Migrate a database from the legacy schema (plural names, free-text roles) to the current one."""

from dataclasses import replace

from leafledger.functions.nulls import all_not_null
from leafledger.integrity.audits import find_role_violations
from leafledger.integrity.values import cast_to_stored_type
from leafledger.schema import (
    DELIVERIES,
    HARVESTS,
    LOTS,
    ROLE,
    SALES,
    TASKS,
    TEXT_TYPE,
    WORKERS,
    Field,
    Table,
)
from leafledger.sources import Database

# Names of the six renamed tables in the legacy schema.
LEGACY_NAMES = {
    LOTS: "lotes",
    WORKERS: "personal",
    HARVESTS: "cosechas",
    DELIVERIES: "entregas",
    SALES: "ventas",
    TASKS: "tareas",
}

QUARANTINED_WORKERS = Table(
    "persona_quarantine", (*WORKERS.fields, Field("reason", TEXT_TYPE))
)

_ROLES_LOAD = "narrowed-roles"


def get_legacy_table(table: Table) -> Table:
    return replace(table, name=LEGACY_NAMES[table])


def migrate(database: Database) -> None:
    """Rename the legacy tables and enforce the allowed roles. A rerun skips completed steps."""
    to_rename = [table for table in LEGACY_NAMES if _has_legacy_name(database, table)]
    for table in LEGACY_NAMES:
        if table in to_rename:
            database.rename(get_legacy_table(table), table)
        else:
            database.register(table)
    if _ROLES_LOAD not in database.loads(WORKERS):
        _enforce_allowed_roles(database)


def _has_legacy_name(database: Database, table: Table) -> bool:
    legacy_table = get_legacy_table(table)
    if database.holds(legacy_table) == database.holds(table):
        raise ValueError(
            f"Exactly one of {legacy_table.name} and {table.name} must be stored"
        )
    return database.holds(legacy_table)


def _enforce_allowed_roles(database: Database) -> None:
    """Quarantine workers with invalid roles and normalize the spelling of the remaining roles.

    Harvests and tasks of quarantined workers are kept. Their foreign keys resolve again once the
    workers are corrected and reinserted.
    """
    workers = database.read(WORKERS)
    database.append(QUARANTINED_WORKERS, find_role_violations(workers), _ROLES_LOAD)
    valid_workers = workers.withColumn(ROLE.name, cast_to_stored_type(ROLE)).filter(
        all_not_null(ROLE.name)
    )
    database.replace(WORKERS, valid_workers, absorbed=[_ROLES_LOAD])
