"""Consecutive row numbers for a stored table, using a single shuffle.

Spark resamples a sort's range bounds on every action, so its ranges cannot be counted without
materializing them. This module samples the bounds once and embeds them in the plan as literals.
Counting the ranges then reads only the two sort columns, and retried tasks get the same rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, lit, when

from leafledger.defaults import SEED
from leafledger.functions.constants import lookup_constant
from leafledger.operators.ordering import range_offset, row_number_in_partition

_ROWS_WORTH_A_RANGE = 25_000
_SAMPLES_PER_RANGE = 50


def rank_descending(df: DataFrame, sort_col: str, key: str, name: str) -> DataFrame:
    """Sort by ``sort_col`` descending, nulls last, and prepend a 1-based rank column ``name``.

    ``sort_col`` must hold numbers or dates. Ties are broken by ascending ``key``, a unique integer,
    so a skewed value is spread over many ranges. ``df`` is scanned more than once and must be
    deterministic; use ``add_row_numbers`` for input that is nondeterministic or costly to compute.
    """
    with_ranges, num_partitions = _assign_ranges(df, sort_col, key)
    return (
        with_ranges.repartitionById(num_partitions, "_range")
        .sortWithinPartitions(desc_nulls_last(sort_col), key)
        .select(_global_position(with_ranges).alias(name), *df.columns)
    )


def number_matching_rows(
    df: DataFrame, condition: Column, key: str, name: str
) -> DataFrame:
    """Prepend a column that numbers the rows matching ``condition`` from 1, by ascending ``key``.

    Rows where ``condition`` is false or null are kept with a null number. As with
    ``rank_descending``, ``df`` must be deterministic.
    """
    flagged = df.withColumns({"_tie": lit(0), "_chosen": condition})
    with_ranges, num_partitions = _assign_ranges(flagged, "_tie", key)
    row_number = when(col("_chosen"), _global_position(with_ranges.filter("_chosen")))
    return (
        with_ranges.repartitionById(num_partitions, "_range")
        .sortWithinPartitions(desc_nulls_last("_chosen"), key)
        .select(row_number.alias(name), *df.columns)
    )


def _assign_ranges(df: DataFrame, sort_col: str, key: str) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``_range`` column, and the number of roughly equal-sized ranges."""
    row_count = df.count()
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(max_partitions, math.ceil(row_count / _ROWS_WORTH_A_RANGE) + 2)
    fraction = min(num_partitions * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
    sample = (
        df.select(sort_col, key).dropna(subset=key).sample(fraction=fraction, seed=SEED)
    )
    return (
        _with_range_id(
            df, sort_col, key, _compute_range_bounds(sample.collect(), num_partitions)
        ),
        num_partitions,
    )


def _global_position(rows_to_number: DataFrame) -> Column:
    """Return the global row number.

    Assumes each range is one partition, with ``rows_to_number`` sorted first within it.
    """
    row_counts = dict(rows_to_number.groupBy("_range").count().collect())
    return range_offset(row_counts, "bigint") + row_number_in_partition()


def _compute_range_bounds(sample: list[tuple], num_partitions: int) -> list[tuple]:
    """Return the ``(value, key)`` end bound of every range except the last."""
    sample = sorted(
        sample, key=lambda pair: (pair[0] is not None, pair[0], -pair[1]), reverse=True
    )
    return [
        sample[len(sample) * i // num_partitions]
        for i in range(1, num_partitions)
        if sample
    ]


def _with_range_id(
    df: DataFrame, sort_col: str, key: str, bounds: list[tuple]
) -> DataFrame:
    """Add ``_range``, the number of bounds that precede the row, using binary search."""

    def lookup_bound(field_index: int, name: str, index: Column) -> Column:
        """Look up one field of a bound. Nulls sort last, so an out-of-range lookup yields them."""
        values = [
            bound[field_index] for bound in bounds if bound[field_index] is not None
        ]
        return (
            lookup_constant(values, index, dtypes[name])
            if values
            else lit(None).cast(dtypes[name])
        )

    range_id = col("_range")
    value = col(sort_col)
    dtypes = dict(df.dtypes)
    df = df.withColumn("_range", lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = range_id + (1 << bit)
        bound_value = lookup_bound(0, sort_col, candidate - 1)
        bound_key = lookup_bound(1, key, candidate - 1)
        is_after_bound = (
            (bound_value > value)
            | (bound_value.isNotNull() & value.isNull())
            | (bound_value.eqNullSafe(value) & (bound_key < col(key)))
        )
        df = df.withColumn(
            "_range", when(is_after_bound, candidate).otherwise(range_id)
        )
    return df
