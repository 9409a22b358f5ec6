"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned, sorted and checkpointed, so task retries cannot move a row to another
partition. Each partition is then numbered or summed independently, offset by the total of the
preceding partitions. Only per-partition totals are collected to the driver.

The sort order must end in a unique column. This makes the result deterministic and allows rows with
equal leading values to be split across partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from leafledger.functions.constants import lookup_constant
from leafledger.operators.lineage import freeze_partitions

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Sort by ``order_by`` and prepend consecutive row numbers starting at ``after + 1``."""
    return number_presorted_rows(_partition_and_sort(df, order_by), output_col, after)[
        0
    ]


def number_presorted_rows(
    df: DataFrame, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number already sorted rows as in ``add_row_numbers``, and also return the row count."""
    partitioned = _materialize_ranges(df)
    row_counts = dict(partitioned.groupBy("_range").count().collect())
    row_number = range_offset(row_counts, "bigint") + col("_place") + after
    return partitioned.select(row_number.alias(output_col), *df.columns), sum(
        row_counts.values()
    )


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based ``position``, an inclusive ``running_total``, and ``grand_total``.

    Null amounts are treated as zero.
    """
    partitioned = _materialize_ranges(_partition_and_sort(df, order_by))
    amount_sum = F.sum(coalesce(amount_col, lit(0)))
    range_stats = partitioned.groupBy("_range").agg(
        F.count("*"), amount_sum.alias("total")
    )
    dtype = range_stats.schema["total"].dataType.simpleString()
    summary = range_stats.collect()
    row_counts = {range_id: count for range_id, count, _ in summary}
    totals = {range_id: total for range_id, _, total in summary}
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *df.columns,
        (range_offset(row_counts, "bigint") + col("_place")).alias("position"),
        (range_offset(totals, dtype) + amount_sum.over(running_window)).alias(
            "running_total"
        ),
        lit(sum(totals.values())).cast(dtype).alias("grand_total"),
    )


def row_number_in_partition() -> Column:
    """Return the 1-based row number within the current partition."""
    return monotonically_increasing_id() % _PARTITION_ID_STRIDE + 1


def range_offset(totals: dict, dtype: str) -> Column:
    """Return the sum of ``totals`` over all ranges preceding the row's ``_range``."""
    ordered_totals = (
        totals.get(range_id, 0) for range_id in range(max(totals, default=0))
    )
    return lookup_constant(accumulate(ordered_totals, initial=0), col("_range"), dtype)


def _partition_and_sort(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort. Unlike ``orderBy``, this also splits single-partition input."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def _materialize_ranges(df: DataFrame) -> DataFrame:
    indexed = df.withColumns(
        {"_range": spark_partition_id(), "_place": row_number_in_partition()}
    )
    return freeze_partitions(indexed)
