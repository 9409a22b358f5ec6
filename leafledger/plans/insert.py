"""Insert a DataFrame into any table as a single statement, enforcing all table constraints."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
)

from leafledger.integrity.audit_log import build_audit_columns, find_unlogged_sales
from leafledger.integrity.faults import TOO_LONG, IntegrityError
from leafledger.integrity.gates import require_valid
from leafledger.integrity.values import get_fields_to_parse, cast_to_stored_type
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import add_row_numbers
from leafledger.plans.journal import complete_pending_loads
from leafledger.schema import ACCOUNT, AUDIT_LOG, KEY_TYPE, SALES, Table
from leafledger.sources import Database, SchemaMismatch


def insert(
    database: Database,
    table: Table,
    df: DataFrame,
    *,
    user: str | None = None,
    moment: datetime | None = None,
    load: str | None = None,
) -> DataFrame:
    """Append all rows and return them as stored, or raise ``IntegrityError`` and write nothing.

    Columns are matched by name, and missing ones are null. Rows without a key get the next
    available keys in input order. No harvest may be dated after the date of ``moment`` (default:
    now), and each sale is logged with that timestamp and ``user`` (default: the Spark user).

    Pass a ``load`` name to make the call idempotent: a retry writes only what is still missing.
    """
    moment = moment or datetime.now()
    load = load or f"insert-{uuid.uuid4().hex}"
    audit_columns = (
        _build_audit_entry(database, user, moment) if table == SALES else None
    )
    complete_pending_loads(database, table)
    if load not in database.loads(table):
        aligned = materialize(_align_to_schema(df, table))
        missing_key_columns = (
            f.name
            for f in table.fields
            if f.type == KEY_TYPE and f.name not in df.columns
        )
        require_valid(
            aligned.drop(*missing_key_columns), table, database, moment.date()
        )
        database.append(table, _with_keys(database, table, aligned), load)
    stored = database.read(table, [load])
    if audit_columns and load not in database.loads(AUDIT_LOG):
        _append_audit_log(database, stored, audit_columns, load)
    return stored


def repair_audit_log(
    database: Database, sales: DataFrame, user: str, moment: datetime
) -> DataFrame:
    """Append and return audit rows for sales missing from the log. Existing rows are unchanged."""
    audit_columns = _build_audit_entry(database, user, moment)
    complete_pending_loads(database, AUDIT_LOG)
    load = f"repair-{uuid.uuid4().hex}"
    _append_audit_log(
        database,
        find_unlogged_sales(sales, database.read(AUDIT_LOG)),
        audit_columns,
        load,
    )
    return database.read(AUDIT_LOG, [load])


def _align_to_schema(df: DataFrame, table: Table) -> DataFrame:
    unknown = set(df.columns) - set(table.columns)
    if unknown:
        raise SchemaMismatch(f"{table.name} has no column {', '.join(sorted(unknown))}")
    missing = {
        f.name: lit(None).cast(f.type) for f in table.fields if f.name not in df.columns
    }
    floats = {
        name: _format_plain_decimal(name)
        for name, dtype in df.dtypes
        if dtype in ("float", "double")
    }
    return df.withColumns(
        {**missing, **floats, "_given": monotonically_increasing_id()}
    )


def _format_plain_decimal(column: str) -> Column:
    """Format a floating-point column as a string without an exponent or trailing zeros."""
    text = col(column).cast("string")
    decimal_text = text.try_cast("decimal(38,15)").try_cast("string")
    return coalesce(regexp_replace(decimal_text, r"\.?0+$", ""), text)


def _with_keys(database: Database, table: Table, df: DataFrame) -> DataFrame:
    typed = df.withColumns(
        {f.name: cast_to_stored_type(f) for f in get_fields_to_parse(df, table)}
    )
    order_by = [isnotnull(table.key), "_given"]
    numbered = add_row_numbers(
        typed, order_by, "_next_key", after=database.largest_key(table, typed)
    )
    return numbered.withColumn(table.key, coalesce(table.key, "_next_key"))


def _build_audit_entry(
    database: Database, user: str | None, moment: datetime
) -> list[Column]:
    user = database.spark.sparkContext.sparkUser() if user is None else user
    if len(user) > ACCOUNT.width:
        raise IntegrityError(AUDIT_LOG.name, {(ACCOUNT.name, TOO_LONG.reason)})
    return build_audit_columns(lit(user), lit(moment.isoformat()))


def _append_audit_log(
    database: Database, sales: DataFrame, audit_columns: list[Column], load: str
) -> None:
    max_key = database.largest_key(AUDIT_LOG)
    numbered = add_row_numbers(
        sales.select("id_ventas"), ["id_ventas"], "id_log", after=max_key
    )
    database.append(AUDIT_LOG, numbered.select("id_log", *audit_columns), load)
