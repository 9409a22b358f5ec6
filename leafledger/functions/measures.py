"""Yield and monetary measures computed with exact arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    nullif,
    try_divide,
    when,
)

from leafledger.schema import TOTAL_TYPE


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return call_function("div", dividend, lit(divisor))


def kilos_per_hectare(kilos_col: str, hectares_col: str = "hectareas") -> Column:
    """Compute yield to two decimals, rounded half away from zero; 0.00 unless area is positive.

    Casting the dividend to scale 3 gives the quotient scale 14, which prevents double rounding
    from treating a near tie as an exact tie.
    """
    quotient = col(kilos_col).cast("decimal(22,3)") / col(hectares_col)
    return when(col(hectares_col) > 0, quotient).otherwise(0).cast(TOTAL_TYPE)


def exact_mean(amount_col: str) -> Column:
    """Aggregate non-null amounts into their mean, rounded half away from zero to six decimals.

    ``avg`` sums low-precision decimals as doubles, which loses cents on large tables.
    """
    total = F.sum(col(amount_col).cast("decimal(14,2)"))
    scaled_mean = integer_divide(total * 10**7, nullif(count(amount_col), lit(0)))
    return (scaled_mean.cast("decimal(20,0)") / 10**7).cast("decimal(14,6)")


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is zero."""
    return try_divide(
        call_function("double", dividend), call_function("double", divisor)
    )
