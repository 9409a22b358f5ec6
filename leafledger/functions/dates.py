"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, dayofmonth, expr, month, trunc, year

from leafledger.functions.measures import integer_divide

# Peak harvest season: March, April and May.
PEAK_MONTHS = (3, 4, 5)

MONTHS = range(1, 13)

# Precedes every record, so truncating an elapsed time toward zero is the same as flooring it.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def is_peak_season(date_col: Column | str) -> Column:
    return month(date_col).isin(*PEAK_MONTHS)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first of its month. Group by this and format after aggregating."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def completed_years(start: Column | str, end: Column | str) -> Column:
    """Return the years between two dates, truncated toward zero; negative if ``start`` is later.

    A year starting on 29 February is not complete on 28 February, so ``months_between`` cannot
    be used.
    """

    def to_yyyymmdd(date_col: Column | str) -> Column:
        return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)

    return ((to_yyyymmdd(end) - to_yyyymmdd(start)) / 10_000).cast("int")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to whole seconds.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    return expr(_ORIGIN) + _elapsed_seconds(timestamp).cast("interval second")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a ``TIMESTAMP_NTZ``."""
    return integer_divide(_elapsed_seconds(timestamp), bucket_seconds)


def _elapsed_seconds(timestamp: Column) -> Column:
    return (timestamp - expr(_ORIGIN)).cast("long")
