"""Prune a stored table by a batch's join keys before joining with it.

Joining a large table shuffles all of it, even when the other side has few rows, so the batch's
distinct keys are counted first. Small key sets are pushed down as a predicate, letting Parquet skip
files, row groups and pages. Larger sets use a broadcast semi join. Above the broadcast threshold,
only a min/max range filter is applied before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from leafledger.operators.lineage import materialize
from leafledger.sources.filesystem import FileSystem

# For a table within both limits, joining directly is cheaper than counting the batch's keys.
_SMALL_TABLE_BYTES = 8 << 20
_SMALL_TABLE_MAX_FILES = 32

_MOST_KEYS_IN_FILTER = 128
_MOST_KEYS_TO_BROADCAST = 2_000_000


def prune_by_keys(stored_df: DataFrame, key_column: str, keys: DataFrame) -> DataFrame:
    """Filter ``stored_df`` to a superset of the rows whose ``key_column`` value is in ``keys``.

    Unmatched rows may remain if ``keys`` is streaming or exact pruning is not worth the cost.
    ``keys`` must have a single column of integer values, which may include duplicates and nulls.
    """
    if keys.isStreaming or _is_small_table(stored_df):
        return stored_df
    keys = keys.toDF(key_column).select(
        col(key_column).try_cast("long").alias(key_column)
    )
    keys = materialize(keys.dropna().distinct())
    key_count, min_key, max_key = keys.agg(
        count("*"), F.min(key_column), F.max(key_column)
    ).first()
    if key_count <= _MOST_KEYS_IN_FILTER:
        return stored_df.filter(
            _build_key_predicate(key_column, sorted(key for (key,) in keys.collect()))
        )
    in_range_df = stored_df.filter(col(key_column).between(min_key, max_key))
    if key_count <= _MOST_KEYS_TO_BROADCAST:
        return in_range_df.join(broadcast(keys), key_column, "left_semi").select(
            stored_df.columns
        )
    return in_range_df


def _is_small_table(df: DataFrame) -> bool:
    files = df.inputFiles()
    file_sizes = (FileSystem(df.sparkSession, file).size(file) for file in files)
    return (
        len(files) <= _SMALL_TABLE_MAX_FILES and sum(file_sizes) <= _SMALL_TABLE_BYTES
    )


def _build_key_predicate(key_column: str, keys: list[int]) -> str:
    """Build a SQL predicate matching ``keys`` as a balanced OR tree of equality checks.

    Parquet pushdown reduces a long IN list to its min/max, but evaluates each OR branch separately.
    """
    if len(keys) < 2:
        return f"`{key_column}` = {keys[0]}L" if keys else "false"
    halves = keys[: len(keys) // 2], keys[len(keys) // 2 :]
    return (
        "("
        + " OR ".join(_build_key_predicate(key_column, half) for half in halves)
        + ")"
    )
