"""Many-to-one joins structured so that adaptive query execution (AQE) can split skewed keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length

from leafledger.operators.lineage import materialize

_MAX_PARTITIONS = 10_000_000
_MOST_BYTES_TO_BROADCAST = 32 << 20


def clear_partitioning_metadata(df: DataFrame) -> DataFrame:
    """Clear the output partitioning known to the planner, without moving any rows.

    AQE splits a skewed join key only if both sides come directly from a shuffle and the next
    operator does not rely on the join's partitioning. This forces a shuffle Spark would otherwise
    skip.
    """
    return df.coalesce(_MAX_PARTITIONS)


def join_totals(
    df: DataFrame, totals: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, allowing AQE to split skewed groups.

    In a plain join with an aggregate, one task would receive all rows of a hot key.
    """
    return df.join(clear_partitioning_metadata(totals), on, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its estimated size is within the threshold.

    Broadcasting avoids shuffling a wide table on the other side of the join. Larger DataFrames get
    no hint. The size estimate assumes scalar columns or integer arrays.
    """
    df = materialize(df)
    string_bytes = [
        octet_length(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    array_bytes = [
        8 * (array_size(name) + 2)
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    fixed_bytes = lit(8 * (len(df.columns) + 2)).cast("long")
    row_bytes = sum(
        (coalesce(size, lit(0)) for size in string_bytes + array_bytes), fixed_bytes
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if total_bytes <= _MOST_BYTES_TO_BROADCAST else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
