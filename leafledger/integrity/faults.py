"""Integrity violation types, with their SQLSTATE codes and error messages."""

from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Violation:
    reason: str
    sqlstate: str
    message: str


ERROR_COLUMNS = tuple(field.name for field in fields(Violation))

# Clients rely on this SQLSTATE and exact message to detect a future harvest date.
FUTURE_DATE = Violation(
    "future_date", "45000", "Error: La fecha de cosecha no puede ser futura."
)

BAD_DATE = Violation("bad_date", "22007", "The value is not a real yyyy-MM-dd date.")
BAD_NUMBER = Violation("bad_number", "22018", "The value is not a number.")
OUT_OF_RANGE = Violation("out_of_range", "22003", "The number does not fit its column.")
TOO_LONG = Violation("too_long", "22001", "The text is longer than its column allows.")
MISSING_VALUE = Violation("missing", "23502", "The column needs a value.")
NOT_ALLOWED = Violation("unknown", "23514", "The value is not one of the allowed ones.")
UNKNOWN_PARENT = Violation("unknown_parent", "23503", "The key names no stored record.")
DUPLICATE_KEY = Violation("duplicate_key", "23505", "The primary key is taken.")
STATEMENT_REJECTED = Violation(
    "statement_rejected", "40002", "Another line of the statement is bad."
)

# Priority order: a row with multiple violations is reported under the first one listed.
VIOLATIONS = (
    FUTURE_DATE,
    BAD_DATE,
    BAD_NUMBER,
    OUT_OF_RANGE,
    TOO_LONG,
    MISSING_VALUE,
    NOT_ALLOWED,
    UNKNOWN_PARENT,
    DUPLICATE_KEY,
    STATEMENT_REJECTED,
)


class IntegrityError(ValueError):
    """Raised when rows fail validation. ``findings`` holds every ``(column, reason)`` found."""

    def __init__(self, table_name: str, findings: set[tuple[str, str]]):
        reasons = {reason for _, reason in findings}
        violation = next(
            violation for violation in VIOLATIONS if violation.reason in reasons
        )
        details = ", ".join(
            f"{table_name}.{column}: {reason}" for column, reason in sorted(findings)
        )
        super().__init__(f"[{violation.sqlstate}] {violation.message} ({details})")
        self.sqlstate = violation.sqlstate
        self.message = violation.message
        self.findings = findings


def first_violation(reason_columns: list[str]) -> Column:
    """Return the highest-priority violation as a (reason, sqlstate, message) struct, or null."""
    columns_sql = ", ".join(reason_columns)
    when_clauses = " ".join(
        f"WHEN '{violation.reason}' IN ({columns_sql}) THEN named_struct('reason', '{violation.reason}', "
        f"'sqlstate', '{violation.sqlstate}', 'message', '{violation.message}')"
        for violation in VIOLATIONS
    )
    return expr(
        f"CASE WHEN coalesce({columns_sql}) IS NULL THEN NULL {when_clauses} END"
    )
