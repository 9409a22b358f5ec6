"""Mitigate data skew by isolating hot groups and repartitioning before explodes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
)

from leafledger.operators.joins import clear_partitioning_metadata
from leafledger.operators.lineage import materialize

# Maximum number of rows from one group that a single task should process.
HOT_GROUP_THRESHOLD = 50_000

_MOST_KEYS_TO_BROADCAST = 1_000_000
_ROWS_PER_TASK = 5_000_000
# Rows per table that a task holds in memory while aggregating, sorting and joining.
_ROWS_HELD_PER_TASK = 500_000


def split_hot_groups(
    df: DataFrame, key: list[str], limit: int = HOT_GROUP_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into groups of at most ``limit`` rows and larger ones. Keys must be non-null.

    The first DataFrame is safe for a plain window, which takes a single shuffle. Only the second
    needs skew handling, which Spark skips if that DataFrame is empty.
    """
    hot_keys = materialize(
        df.groupBy(*key).count().filter(col("count") > limit).select(*key)
    )
    hot_key_count = hot_keys.count()
    if hot_key_count == 0:
        return df, df.limit(0)
    if hot_key_count <= _MOST_KEYS_TO_BROADCAST:
        hot_keys = broadcast(hot_keys)
    return clear_partitioning_metadata(df.join(hot_keys, key, "left_anti")), df.join(
        hot_keys, key, "left_semi"
    )


def repartition_for_explode(df: DataFrame, expected_rows: int, key: str) -> DataFrame:
    """Repartition by a unique key before an explode, whose output size Spark cannot estimate."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, expected_rows // _ROWS_PER_TASK), key)


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count that keeps per-task memory bounded for these DataFrames.

    Adaptive query execution sizes partitions by compressed bytes and only coalesces them. It would
    give each task millions of narrow rows, which need far more memory in hash tables and sorts.
    """
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return max(cores, math.ceil(max(df.count() for df in dfs) / _ROWS_HELD_PER_TASK))


def has_hot_key(df: DataFrame, key: str, tasks: int) -> bool:
    """Check whether hash partitioning by ``key`` would overload any task, ignoring null keys."""
    partition_sizes = (
        df.filter(isnotnull(key)).groupBy(pmod(F.hash(key), lit(tasks))).count()
    )
    return not partition_sizes.filter(col("count") > 2 * _ROWS_HELD_PER_TASK).isEmpty()


def sum_by_key(df: DataFrame, key: str, tasks: int, is_skewed: bool) -> DataFrame:
    """Sum all other columns per non-null ``key``, hash-partitioned into ``tasks`` partitions.

    Co-partitioned DataFrames can join the result without another shuffle. If ``is_skewed``, rows
    are pre-aggregated per source partition so that no task receives all rows of a hot key.
    """
    sums = [F.sum(name).alias(name) for name in df.columns if name != key]
    df = df.filter(isnotnull(key))
    if is_skewed:
        salted = df.withColumn("_origin", spark_partition_id())
        df = (
            salted.repartition(tasks, key, "_origin").groupBy(key, "_origin").agg(*sums)
        )
    return df.repartition(tasks, key).groupBy(key).agg(*sums)
