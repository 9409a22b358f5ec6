"""Placing records in weighted shards by rendezvous hashing, with built-in functions only.

Every shard draws a number from the record's key and its own id, and the best draw takes the
record (Thaler and Ravishankar, 1998; weights after Schindelhauer and Schomaker, 2005). A shard's
draw does not depend on the others. So a new shard takes records only into itself, a retired one
gives up only its own, and no other record moves.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from leafledger.functions.constants import lookup_constant
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import add_row_numbers

_FRACTION_BITS = 52


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard of a key, from 0. Shard i gets a share of the keys in proportion to weights[i].

    A weight of 0 retires a shard without renumbering the others. Keys are hashed as text, so
    widening an integer column moves nothing. Null keys share one shard.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )
    name = (col(key) if isinstance(key, str) else key).cast("string")

    def waiting_time(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(shard, name), 64 - _FRACTION_BITS)
        uniform = (bits + 0.5) / float(1 << _FRACTION_BITS)
        time = when(weight > 0, -log(uniform) / weight).otherwise(math.inf)
        return struct(time.alias("time"), shard.alias("shard"))

    return array_min(transform(lit(list(map(float, weights))), waiting_time))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """The records with their ``shard`` and their ``slot`` in it, from 0 in the order of the keys.

    Every row gets a slot of its own, also if it repeats another or its key; null keys come first.
    Slots are numbered in sorted ranges, so no shard and no common key has to fit one task. Columns
    named ``shard`` or ``slot`` are replaced and all others kept, whatever they hold. An empty table
    gives an empty result.
    """
    # Once written, the tie-breaker of a row is the same for every task that reads it.
    placed = materialize(
        records.select(
            struct("*").alias("record"),
            rendezvous_shard(key, weights).alias("shard"),
            col(key).alias("key"),
            monotonically_increasing_id().alias("tie"),
        )
    )
    sizes = dict(placed.groupBy("shard").count().collect())
    firsts = accumulate(
        (sizes.get(shard, 0) for shard in range(len(weights))), initial=1
    )
    slot = col("number") - lookup_constant(firsts, col("shard"), "bigint")
    record = col("record").withField("shard", col("shard")).withField("slot", slot)
    numbered = add_row_numbers(placed, ["shard", "key", "tie"], "number")
    return numbered.select(record.alias("record")).select("record.*")


def find_shard_moves(
    records: DataFrame,
    key: str,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
) -> DataFrame:
    """The records that a change of weights moves, with ``old_shard`` and ``new_shard``."""
    old = rendezvous_shard(key, old_weights)
    new = rendezvous_shard(key, new_weights)
    return records.withColumns({"old_shard": old, "new_shard": new}).filter(
        "old_shard != new_shard"
    )


def write_shards(
    records: DataFrame, key: str, weights: Sequence[float], path: str
) -> None:
    """Write a new Parquet folder with one ``shard=<n>`` folder per shard, each in slot order."""
    sharded = assign_shards(records, key, weights)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
