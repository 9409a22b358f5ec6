"""Lookups into small precomputed arrays of constants."""

from collections.abc import Iterable
from decimal import Decimal

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import get, greatest, least, lit, split


def lookup_constant(
    values: Iterable[int | float | Decimal], index: Column, element_type: str = "double"
) -> Column:
    """Return the element of ``values`` at the zero-based ``index``.

    The values are passed as one string literal that Spark constant-folds into an array. Separate
    literals would each need a JVM call, and every new list would trigger code generation.
    """
    array = split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
    return get(array, index)


def interpolate(points: Iterable[tuple[int, float]], x: Column) -> Column:
    """Linearly interpolate ``points`` at integer ``x``, clamping ``x`` to their range.

    Returns 0 if there are no points.
    """
    xs, ys = zip(*sorted(points) or [(0, 0.0)])
    clamped_x = greatest(least(x, lit(xs[-1])), lit(xs[0]))
    return lookup_constant(
        np.interp(range(xs[0], xs[-1] + 1), xs, ys).tolist(), clamped_x - xs[0]
    )
