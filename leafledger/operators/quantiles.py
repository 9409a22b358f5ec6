"""Exact medians of integers, for groups of any size.

Spark's built-in ``median`` collects all distinct values of a group in one task. This module counts
values in blocks first, then searches only the blocks that contain the middle values.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

# 32-bit values fall into at most 2^16 blocks of at most 2^16 values, which bounds both windows.
_BLOCK_BITS = 16


def exact_median(
    histogram: DataFrame, group_cols: list[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for an even count.

    ``histogram`` must have non-null group and value columns, and a ``count`` for each combination.
    """
    binned = histogram.withColumn("_block", shiftright(value_col, _BLOCK_BITS))
    group_window = Window.partitionBy(*group_cols)
    median_blocks = (
        binned.groupBy(*group_cols, "_block")
        .agg(F.sum("count").alias("_in_block"))
        .withColumns(
            {
                "_size": F.sum("_in_block").over(group_window),
                "_before_block": _sum_before(
                    "_in_block", group_window.orderBy("_block")
                ),
            }
        )
        .filter(_contains_median(col("_before_block"), col("_in_block")))
    )
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(value_col)
    return (
        binned.join(median_blocks, [*group_cols, "_block"])
        .withColumn(
            "_before", col("_before_block") + _sum_before("count", block_window)
        )
        .filter(_contains_median(col("_before"), col("count")))
        .groupBy(*group_cols)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"))
    )


def _sum_before(count_col: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(count_col).over(running_window) - col(count_col)


def _contains_median(count_before: Column, count: Column) -> Column:
    """Check whether at most half of the group lies on either side of these ``count`` values."""
    return col("_size").between(count_before * 2, (count_before + count) * 2)
