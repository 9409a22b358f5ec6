"""Field-level validation of type, length, allowed values and future dates.

Values that do not yet have their declared type are validated as strings, so the same value gets
the same result whether it is queued or inserted directly.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import char_length, col, isnotnull, lit, when

from leafledger.functions.parsing import parse, is_well_formed
from leafledger.functions.text import canonicalize
from leafledger.integrity import faults
from leafledger.schema import DATE_TYPE, TIMESTAMP_TYPE, TEXT_TYPE, Field, Table


def get_fields_to_parse(df: DataFrame, table: Table) -> list[Field]:
    """Return the fields whose column in ``df`` is a string or differs from the declared type."""
    actual_types = {column.name: column.dataType for column in df.schema}
    input_fields = (field for field in table.fields if field.name in actual_types)
    return [
        field
        for field in input_fields
        if field.type == TEXT_TYPE or field.type != actual_types[field.name]
    ]


def cast_to_stored_type(field: Field) -> Column:
    """Convert the field's column to its stored representation, or null if it cannot be parsed."""
    text = col(field.name).cast(TEXT_TYPE)
    if field.allowed:
        return canonicalize(text, field.allowed)
    return text if field.type == TEXT_TYPE else parse(text, field.type)


def violation_reason(field: Field, as_of: Column | None = None) -> Column:
    """Return the violation reason for the field's column, or null if the value is valid.

    Future dates are checked only if ``as_of`` is given.
    """
    text = col(field.name).cast(TEXT_TYPE)
    value = cast_to_stored_type(field)
    if field.allowed:
        missing_reason = when(text.isNull(), faults.MISSING_VALUE.reason)
        return missing_reason.when(value.isNull(), faults.NOT_ALLOWED.reason)
    if field.type == TEXT_TYPE:
        return when(char_length(text) > field.width, faults.TOO_LONG.reason)
    parse_failed = text.isNotNull() & value.isNull()
    if field.type in (DATE_TYPE, TIMESTAMP_TYPE):
        date_reason = when(parse_failed, faults.BAD_DATE.reason)
        if field.never_future and as_of is not None:
            return date_reason.when(value > as_of, faults.FUTURE_DATE.reason)
        return date_reason
    number_reason = when(~is_well_formed(text, field.type), faults.BAD_NUMBER.reason)
    return number_reason.when(parse_failed, faults.OUT_OF_RANGE.reason)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def is_too_long(fields: Iterable[Field]) -> Column:
    """Check whether any of these typed columns exceeds its maximum string length."""
    return any_of(
        char_length(field.name) > field.width for field in fields if field.width
    )


def is_not_allowed(fields: Iterable[Field]) -> Column:
    """Check whether any of these typed columns has a non-null value outside its allowed set."""
    return any_of(
        isnotnull(f.name) & cast_to_stored_type(f).isNull() for f in fields if f.allowed
    )


def is_future(fields: Iterable[Field], as_of: Column) -> Column:
    """Check whether any of these typed columns marked ``never_future`` is after ``as_of``."""
    return any_of(col(field.name) > as_of for field in fields if field.never_future)


def canonicalize_enum_values(df: DataFrame, table: Table) -> DataFrame:
    """Replace the values in each enum column with their canonical spelling."""
    return df.withColumns(
        {f.name: cast_to_stored_type(f) for f in table.fields if f.allowed}
    )
