"""Mix sources to target weights with pivotal dependent rounding (Deville and Tillé, 1998).

A source's target word count sets the sampling rate of its documents, for example 1.3. The integer
part gives the guaranteed copies. Fractional parts are rounded in pairs by randomly transferring
mass (expected words) between two documents until one is fully included or excluded. Each transfer
preserves both expectations and their sum, so a source ends up within one document of its target.
With independent Bernoulli sampling, the error would grow with the square root of the source size.

Rounding runs as a tree reduction: each node rounds a bounded number of documents and passes at
most one fractional remainder to its parent.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    isnan,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from leafledger.defaults import SEED
from leafledger.functions.constants import lookup_constant
from leafledger.llm.texts import text_or_empty, word_count
from leafledger.operators.joins import union_all
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import add_row_numbers

# Target number of documents or remainders per node of the reduction tree.
_FAN_IN = 1024


def cycle_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` (code point order, nulls last)."""
    sources = documents.select("source").distinct()
    numbered = add_row_numbers(sources, [asc_nulls_last("source")], "number", after=-1)
    pattern_index = (col("number") % len(pattern)).cast("int")
    return numbered.select(
        "source", lookup_constant(pattern, pattern_index).alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``source``, ``text``) to sample.

    ``budget`` times the total word count is allocated in proportion to ``weights``, which has one
    ``weight`` per ``source``. Each target is capped at ``max_copies`` times the source's word
    count, and the excess is redistributed by weight. Sources without a positive weight get nothing.

    The result has ``doc_id``, ``source``, ``identity``, ``size`` (word count), ``source_size``,
    ``target``, ``copies`` and ``taken`` (word count across all copies). A source's final remainder
    is rounded to nearest, with ties rounded down, so the source is within half a document of its
    target. The result is deterministic for a given seed, regardless of row order or partitioning.

    Null is a valid source and id. Texts are never truncated; null and blank texts have size 0 and
    are not sampled. Rows are deduplicated on the three input columns. Other columns are ignored,
    and empty input produces an empty result.
    """
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = materialize(
        documents.select("doc_id", "source", _document_hash(), size).distinct()
    )
    source_targets = _compute_source_targets(doc_sizes, weights, budget, max_copies)
    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    seeded_hash = xxhash64("identity", lit(seed))
    allocations = _join_on_source(doc_sizes, source_targets).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        floor(rate).alias("whole"),
        ((rate - floor(rate)) * col("size")).alias("mass"),
        seeded_hash.alias("draw"),
        pmod(seeded_hash, "leaves").alias("node"),
    )
    rounded = _tree_round(
        allocations, source_targets.agg(F.max("leaves")).first()[0] or 1
    )
    copies = col("whole") + (col("mass") * 2 > col("size")).cast("long")
    return rounded.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from ``plan_mix``, preserving all columns."""
    join_key = struct("doc_id", "identity").alias("key")
    copy_counts = plan.filter("copies > 0").select(join_key, "copies")
    return (
        documents.select("doc_id", _document_hash(), struct("*").alias("document"))
        .select(join_key, "document")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
        .select(inline(array_repeat("document", "copies")))
    )


def pivotal_round(
    masses: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Transfer mass between pairs of items until at most one has ``0 < mass < size``.

    Preserves the total mass and the expected mass of each item.
    """
    masses = masses.astype(float)
    while len(fractional := np.flatnonzero((masses > 0) & (masses < sizes))) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        total = masses[left] + masses[right]
        left_max = np.minimum(total, sizes[left])
        right_max = np.minimum(total, sizes[right])
        left_min = total - right_max
        to_left = (
            rng.random(len(left)) * (left_max - left_min) < masses[left] - left_min
        )
        masses[left] = np.where(to_left, left_max, left_min)
        masses[right] = np.where(to_left, total - left_max, right_max)
    return masses


def _document_hash() -> Column:
    """Return a content hash that distinguishes documents with null or duplicate ids."""
    return xxhash64("doc_id", isnull("source"), "source", "text").alias("identity")


def _join_on_source(df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    renamed = lookup.withColumnRenamed("source", "same_source")
    return df.join(renamed, expr("source <=> same_source"), how).drop("same_source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Words per unit of weight increase until the budget is allocated or all sources are capped.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), ceil(count("*") / _FAN_IN).alias("leaves")
    )
    weight = col("weight")
    cap = col("source_size") * max_copies
    valid_weights = (
        weights.filter((weight > 0) & ~isnan(weight))
        .groupBy("source")
        .agg(F.max(weight.cast("double")).alias("weight"))
    )
    sources = materialize(
        _join_on_source(totals, valid_weights, "left").fillna({"weight": 0.0})
    )
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = next_scale


def _tree_round(allocations: DataFrame, num_nodes: int) -> DataFrame:
    """Round masses one tree level at a time. ``num_nodes`` is the largest source's leaf count."""
    is_fractional = (col("mass") > 0) & (col("mass") < col("size"))
    schema = allocations.schema.toNullable()
    rounded_dfs = []
    while True:
        allocations = allocations.groupBy("source", "node").applyInArrow(
            _round_node_masses, schema
        )
        if num_nodes == 1:
            return union_all([*rounded_dfs, allocations])
        allocations = materialize(allocations)
        rounded_dfs.append(allocations.filter(~is_fractional))
        parent_cols = {"node": floor(col("node") / _FAN_IN), "draw": xxhash64("draw")}
        allocations = allocations.filter(is_fractional).withColumns(parent_cols)
        num_nodes = -(-num_nodes // _FAN_IN)


def _round_node_masses(node: pa.Table) -> pa.Table:
    node = node.sort_by("draw")
    rng = np.random.default_rng(abs(node["draw"][0].as_py()))
    masses = pivotal_round(node["mass"].to_numpy(), node["size"].to_numpy(), rng)
    return node.set_column(node.column_names.index("mass"), "mass", pa.array(masses))
