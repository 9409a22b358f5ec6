"""Pre-write validation derived from each table's schema definition."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from leafledger.integrity import faults
from leafledger.integrity.keys import find_orphans, get_parent_keys
from leafledger.integrity.values import (
    get_fields_to_parse,
    cast_to_stored_type,
    violation_reason,
)
from leafledger.operators.joins import join_totals, union_all
from leafledger.schema import KEY_TYPE, Queue, Table
from leafledger.sources import Source
from leafledger.sources.narrowing import prune_by_keys


def validate_lines(
    lines: DataFrame,
    queue: Queue,
    source: Source,
    duplicate_keys: DataFrame | None = None,
) -> DataFrame:
    """Validate each queued line independently, as of the date it was received.

    Adds three columns to the raw line: ``typed``, a struct of its values cast to their stored
    types; ``faults``, a struct with the violation reason or null for each validated column; and
    the ``faulty`` flag. If ``duplicate_keys`` (the output of ``find_duplicate_keys``) is given, a
    line is also invalid when its primary key is already stored or used by an earlier line.
    """
    raw_lines = lines
    received_date = col("recibido").cast("date")
    typed_values, reasons = {}, {}
    for field in queue.values:
        if field.type != KEY_TYPE:
            typed_values[field.name] = cast_to_stored_type(field)
            reasons[field.name] = violation_reason(field, received_date)
            continue
        typed_values[field.name] = col(field.name)
        if field.parent:
            match_col = f"_found_{field.name}"
            parent_keys = get_parent_keys(field, source, raw_lines).withColumn(
                match_col, lit(True)
            )
            lines = lines.join(parent_keys, field.name, "left")
            is_orphan = isnotnull(field.name) & isnull(match_col)
            reasons[field.name] = when(is_orphan, faults.UNKNOWN_PARENT.reason)
        elif duplicate_keys is not None:
            lines = join_totals(lines, duplicate_keys, field.name, "left")
            is_duplicate = expr("already_stored OR first_id_fila < id_fila")
            reasons[field.name] = when(is_duplicate, faults.DUPLICATE_KEY.reason)
    validated = lines.select(
        *raw_lines.columns,
        _named_struct(typed_values, "typed"),
        _named_struct(reasons, "faults"),
    )
    return validated.withColumn(
        "faulty", coalesce(*get_violation_columns(validated)).isNotNull()
    )


def get_violation_columns(validated: DataFrame) -> list[str]:
    """Return the names of the nested violation reason columns added by ``validate_lines``."""
    return [f"faults.{name}" for name in validated.schema["faults"].dataType.names]


def with_errors(
    validated: DataFrame, queue: Queue, rejected_lines: DataFrame | None = None
) -> DataFrame:
    """Add an ``error`` column with each line's own violation, or else its statement's rejection.

    A statement is rejected if any of its lines is invalid. ``rejected_lines`` holds previously
    rejected lines, whose statements remain rejected.
    """
    reason_columns = get_violation_columns(validated)
    if not queue.has_statements:
        return validated.withColumn("error", faults.first_violation(reason_columns))
    rejected_ids = validated.filter("faulty").select("id_envio")
    if rejected_lines is not None:
        rejected_ids = rejected_ids.union(rejected_lines.select("id_envio"))
    rejections = rejected_ids.distinct().withColumn(
        "refused", lit(faults.STATEMENT_REJECTED.reason)
    )
    joined = join_totals(validated, rejections, "id_envio", "left")
    return joined.withColumn(
        "error", faults.first_violation([*reason_columns, "refused"])
    ).drop("refused")


def require_valid(df: DataFrame, table: Table, source: Source, as_of: date) -> None:
    """Raise ``IntegrityError`` unless all rows are valid for insertion into the table.

    Primary and foreign keys are checked only if ``df`` has those columns. Only distinct
    ``(column, reason)`` pairs are collected to the driver, not the invalid rows.
    """
    finding_dfs = [_find_value_violations(df, table, as_of)]
    for field in table.values:
        if field.parent and field.name in df.columns:
            child_keys = df.select(
                col(field.name).try_cast(KEY_TYPE).alias(field.name)
            ).distinct()
            orphans = find_orphans(child_keys, field, source, is_batch=True)
            finding_dfs.append(_to_findings(orphans, field.name, faults.UNKNOWN_PARENT))
    if table.key in df.columns:
        key_conflicts = _find_key_conflicts(df, table, source)
        finding_dfs.append(_to_findings(key_conflicts, table.key, faults.DUPLICATE_KEY))
    findings = {tuple(row) for row in union_all(finding_dfs).distinct().collect()}
    if findings:
        raise faults.IntegrityError(table.name, findings)


def _find_value_violations(df: DataFrame, table: Table, as_of: date) -> DataFrame:
    as_of_col = lit(as_of)
    reasons = {
        field.name: violation_reason(field, as_of_col)
        for field in get_fields_to_parse(df, table)
    }
    for field in table.values:
        if field.never_future and field.name not in reasons:
            reasons[field.name] = when(
                col(field.name) > as_of_col, faults.FUTURE_DATE.reason
            )
    reason_map = create_map(
        *(item for name in reasons for item in (lit(name), reasons[name]))
    )
    return df.select(explode(reason_map).alias("column_name", "reason")).dropna()


def _find_key_conflicts(df: DataFrame, table: Table, source: Source) -> DataFrame:
    key_counts = (
        df.groupBy(col(table.key).try_cast(KEY_TYPE).alias(table.key)).count().dropna()
    )
    existing_keys = prune_by_keys(
        source.read(table).select(table.key), table.key, key_counts.select(table.key)
    )
    existing_keys = existing_keys.withColumn("held", lit(True))
    return key_counts.join(existing_keys, table.key, "left").filter("held OR count > 1")


def _to_findings(
    invalid_df: DataFrame, column: str, violation: faults.Violation
) -> DataFrame:
    return invalid_df.select(
        lit(column).alias("column_name"), lit(violation.reason).alias("reason")
    )


def _named_struct(fields: dict[str, Column], name: str) -> Column:
    return struct(
        *(value.alias(field_name) for field_name, value in fields.items())
    ).alias(name)
