"""Cluster near-duplicate documents using MinHash LSH and hub-and-spoke candidate pairs.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Bucket nodes by signature band. The node with the lowest id in a bucket is its hub.
3. Compare each node with its most frequent hub. This connects most of a near-duplicate cluster
   with one comparison per member, regardless of cluster size.
4. Hub comparisons miss members that are similar to each other but not to their hub. In buckets
   that still span multiple components, use each member outside the largest (the core) as a hub.
5. Boilerplate fills buckets with dissimilar texts. Before step 4, prune these oversized buckets
   by counting how many of each text's shingles occur in any other component. Rebucket those still
   oversized by each text's rarest shingles (prefix filtering) if that reduces the comparisons.

Every edge is verified on the full shingle sets, and every pair within a bucket is resolved.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    mode,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from leafledger.llm.batches import map_wide_rows, split_batches, slice_by_text_bytes
from leafledger.llm.minhash import compute_band_keys, build_shingle_sets
from leafledger.llm.texts import text_or_empty
from leafledger.operators.graphs import connected_components
from leafledger.operators.joins import broadcast_if_small, join_totals
from leafledger.operators.lineage import materialize

# Buckets are split into blocks of about this many shingles or nodes. Each task holds two blocks.
_BLOCK_SHINGLES = 1 << 19
_BLOCK_NODES = 512
# Above this many non-core blocks, counting a bucket's shingles is cheaper than pairing its blocks.
_MOST_BLOCKS_UNTHINNED = 4

_LINKS_SCHEMA = "a long, b long"

Values = TypeVar("Values", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``threshold``. A pair with similarity s shares no bucket with probability
    (1 - s ** band_size) ** bands: by default 5 in a million at 0.8, and 6 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6

    def is_met(self, shared: Values, summed_sizes: Values) -> Values:
        """Check Jaccard similarity in integer arithmetic so that pairs at the threshold match."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return shared * ratio.denominator >= (summed_sizes - shared) * ratio.numerator


def group_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (``doc_id``, ``text``) row.

    ``component_id`` is the lowest id in the connected component, and that document is kept.
    Texts are never truncated. Null or blank texts have no shingles and never match. Rows with a
    null id never match either; they are kept and have a null component. Rows that share an id are
    treated as one document that can match on any of its texts, and each produces an output row.
    Other columns are ignored, and empty input produces an empty result.
    """
    documents = documents.select(col("doc_id").cast("long"), text_or_empty())
    sketches = materialize(
        map_wide_rows(
            documents,
            partial(_sketch_texts, likeness=likeness),
            "doc_id long, n_shingles long, fingerprint binary, buckets array<long>",
        )
    )
    nodes = (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )
    components = connected_components(_find_verified_links(nodes, documents, likeness))
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", coalesce("component", "node").alias("component")
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return join_totals(sketches, labels, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id or no words are all kept.
    """
    duplicate_ids = broadcast_if_small(
        group_near_duplicates(documents, likeness)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .select("doc_id", "kept")
    )
    unique_docs = documents.join(duplicate_ids, "doc_id", "left_anti")
    repeated_docs = documents.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"])).to(
        documents.schema
    )


def _find_verified_links(
    nodes: DataFrame, documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough edges ``(a, b)`` to connect every pair of similar nodes that share a bucket."""
    members = materialize(_find_shared_buckets(nodes))
    candidates = broadcast_if_small(members.select("node").distinct())
    texts = materialize(
        documents.toDF("node", "text").join(candidates, "node", "left_semi").distinct()
    )

    edges = _link_to_best_hubs(members, texts, likeness)
    previous_count = math.inf
    for iteration in count():
        members = materialize(
            _find_unresolved_buckets(members, connected_components(edges), iteration)
        )
        # A poor hub leaves many members unmatched. Retry with new hubs while that count halves.
        unmatched = members.filter("outside AND outer_blocks > 1")
        unmatched_count = unmatched.count()
        if not 0 < unmatched_count <= previous_count / 2:
            break
        edges = edges.union(_link_to_best_hubs(unmatched, texts, likeness))
        previous_count = unmatched_count
    members = _rebucket_large_buckets(
        _thin_crowds(members, texts, likeness), texts, likeness
    )
    return edges.union(_link_outsiders(members, texts, likeness))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, with their ``load`` and the bucket's ``hub``."""
    load = greatest("n_shingles", lit(_BLOCK_SHINGLES // _BLOCK_NODES))
    members = nodes.select(
        explode("buckets").alias("bucket"), "node", load.alias("load")
    )
    hubs = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.max("node").alias("highest"))
        .filter("hub < highest")
        .drop("highest")
    )
    return members.join(broadcast_if_small(hubs), "bucket")


def _link_to_best_hubs(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    best_hubs = (
        members.filter("node != hub")
        .groupBy("node")
        .agg(mode("hub", deterministic=True).alias("hub"))
    )
    pairs = best_hubs.join(texts, "node").join(texts.toDF("hub", "hub_text"), "hub")
    return materialize(
        map_wide_rows(
            pairs, partial(_verify_hub_pairs, likeness=likeness), _LINKS_SCHEMA
        )
    )


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, iteration: int
) -> DataFrame:
    """Return the members of buckets spanning multiple components, with the largest as the core."""
    labelled = members.join(components, "node", "left").select(
        "bucket", "node", "load", coalesce("component", "node").alias("label")
    )
    return _assign_bucket_cores(labelled.withColumn("side", col("label")), iteration)


def _assign_bucket_cores(members: DataFrame, iteration: int = 0) -> DataFrame:
    """Mark each bucket's largest ``side`` as its core, and drop buckets with only one side.

    Members with the same ``side`` do not need to be compared.
    """
    side_stats = members.groupBy("bucket", "side").agg(
        F.sum("load").alias("load"),
        min_by("node", xxhash64("node", lit(iteration))).alias("hub"),
    )
    buckets = (
        side_stats.groupBy("bucket")
        .agg(
            F.max(struct("load", "side", "hub")).alias("core"),
            F.sum("load").alias("total"),
        )
        .filter("total > core.load")
    )
    return join_totals(members, buckets, "bucket").select(
        "bucket",
        "node",
        "load",
        "label",
        "core.hub",
        expr("side IS DISTINCT FROM core.side").alias("outside"),
        _blocks(col("total") - col("core.load")).alias("outer_blocks"),
        _blocks(col("core.load")).alias("core_blocks"),
    )


def _blocks(load: Column) -> Column:
    return ceil(load / _BLOCK_SHINGLES)


def _thin_crowds(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prune candidate pairs that cannot match from oversized buckets, without losing any edge.

    ``common`` counts a text's shingles that occur in any other component of these buckets, so it
    is an upper bound on the overlap with any one text from them. A text is dropped if it would
    miss the threshold even against a text made of only those shingles. Texts that would miss it
    against a text of their own size cannot match each other, since one of any pair is the smaller,
    so they are assigned the same ``side``.
    """
    is_oversized = col("outer_blocks") > _MOST_BLOCKS_UNTHINNED
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    max_overlap, size = col("common"), col("size")
    candidates = (
        _count_shared_shingles(
            oversized.select("node", "label").distinct().join(texts, "node"), likeness
        )
        .filter(likeness.is_met(max_overlap, size + max_overlap))
        .groupBy("node")
        .agg(F.max(likeness.is_met(max_overlap, 2 * size)).alias("may_be_smaller"))
    )
    side = when(col("may_be_smaller"), col("label"))
    pruned = _assign_bucket_cores(
        oversized.join(materialize(candidates), "node").withColumn("side", side)
    )
    return materialize(members.filter(~is_oversized).unionByName(pruned))


def _rebucket_large_buckets(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Deduplicate buckets, and replace oversized ones with prefix-filter buckets if cheaper.

    Similar pairs share a bucket either way.
    """
    members = _deduplicate_buckets(members)
    is_oversized = col("outer_blocks") > _MOST_BLOCKS_UNTHINNED
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    nodes = oversized.select("node", "label", "load").distinct()
    prefix_buckets = _build_prefix_filter_buckets(
        nodes.join(texts, "node"), likeness
    ).join(nodes, "node")
    rebucketed = prefix_buckets.withColumn(
        "side", when(col("may_be_smaller"), col("label"))
    )
    cost = expr(
        "coalesce(sum(load * (outer_blocks + if(outside, core_blocks - 1, 0))), 0)"
    )
    options = oversized, _deduplicate_buckets(
        materialize(_assign_bucket_cores(materialize(rebucketed)))
    )
    cheapest = min(options, key=lambda df: df.agg(cost).first()[0])
    return members.filter(~is_oversized).unionByName(cheapest)


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Drop duplicate buckets. Similar texts collide in many but only need to be compared once."""
    digests = [
        bit_xor(xxhash64(lit(n), "node", "outside")).alias(f"d{n}") for n in (0, 1)
    ]
    unique_buckets = (
        members.groupBy("bucket").agg(*digests).groupBy("d0", "d1").agg(F.min("bucket"))
    )
    return materialize(
        members.join(unique_buckets.toDF("d0", "d1", "bucket"), "bucket", "left_semi")
    )


def _build_prefix_filter_buckets(
    texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each ``node`` a ``bucket`` per shingle that could be the rarest shared with a match.

    With shingles ordered rarest first, two texts overlap in at most the ``rest`` shingles from
    their first shared one onwards (Xiao et al., 2008). This bound must meet the threshold for the
    smaller text against one of its own size, and for the larger text against the smallest such
    text in the bucket.
    """
    shingles = _explode_shingles(texts, likeness)
    doc_frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    rank = row_number().over(
        Window.partitionBy("node", "variant").orderBy("holders", "shingle")
    )
    size, max_overlap = col("size"), col("rest")
    prefixes = materialize(
        join_totals(shingles, doc_frequencies, "shingle")
        .withColumn("rest", size - rank + 1)
        .filter(likeness.is_met(max_overlap, size + max_overlap) & (col("holders") > 1))
        .withColumn("may_be_smaller", likeness.is_met(max_overlap, 2 * size))
    )
    min_sizes = (
        prefixes.filter("may_be_smaller")
        .groupBy("shingle")
        .agg(F.min(size).alias("smallest"))
    )
    return (
        join_totals(prefixes, min_sizes, "shingle")
        .filter(
            (size >= col("smallest"))
            & likeness.is_met(max_overlap, size + col("smallest"))
        )
        .groupBy(col("shingle").alias("bucket"), "node")
        .agg(F.max("may_be_smaller").alias("may_be_smaller"))
    )


def _explode_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per text and ``shingle``, with the ``size`` of the text's shingle set."""
    shingle_sets = materialize(
        map_wide_rows(
            texts.select("node", "label", xxhash64("text").alias("variant"), "text"),
            partial(_list_shingles, likeness=likeness),
            "node long, label long, variant long, size long, shingles array<long>",
        )
    )
    return shingle_sets.withColumn("shingle", explode("shingles")).drop("shingles")


def _count_shared_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each text's ``size`` and the number of its shingles found under another ``label``.

    Texts with no such shingles are omitted.
    """
    shingles = _explode_shingles(texts, likeness)
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") < F.max("label")).alias("is_common"))
        .filter("is_common")
        .select("shingle")
    )
    return (
        shingles.join(broadcast_if_small(shared_shingles), "shingle", "left_semi")
        .groupBy("node", "variant", "size")
        .agg(F.count("*").alias("common"))
    )


def _link_outsiders(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find edges by comparing each non-core block with every other block in its bucket."""
    is_outside = col("outside")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    node_hash = xxhash64("node")
    block_id = when(is_outside, pmod(node_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(node_hash, core_blocks)
    )
    other_block_ids = sequence(
        lit(0), when(is_outside, outer_blocks + core_blocks).otherwise(outer_blocks) - 1
    )
    tiles = (
        members.withColumns({"own": block_id, "other": explode(other_block_ids)})
        .filter("own != other")
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .join(texts, "node")
        .select("bucket", "low", "high", "label", "outside", "text")
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _verify_tile_pairs(tile, likeness), _LINKS_SCHEMA
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        band_keys = compute_band_keys(
            shingle_sets, likeness.bands, likeness.band_size
        ).ravel()
        offsets = np.arange(0, len(band_keys) + 1, likeness.bands, dtype=np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": pa.ListArray.from_arrays(offsets, band_keys),
            }
        )


def _list_shingles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch["text"], likeness.shingle_words)
        ]
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column("shingles", pa.array(shingle_sets, pa.list_(pa.int64())))
        )


def _verify_hub_pairs(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", "hub_text"):
        hubs = batch["hub_text"].dictionary_encode()
        hub_sets = build_shingle_sets(hubs.dictionary, likeness.shingle_words)
        node_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        pairs = [
            (node_set, hub_sets[i])
            for node_set, i in zip(node_sets, hubs.indices.to_pylist())
        ]
        shared = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        is_similar = likeness.is_met(
            shared,
            np.array([len(node_set) + len(hub_set) for node_set, hub_set in pairs]),
        )
        edges = pa.record_batch({"a": batch["hub"], "b": batch["node"]})
        yield edges.filter(is_similar & (shared > 0))


def _verify_tile_pairs(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compare each non-core text with its whole tile, and return one edge per merged component."""
    texts = tile["text"].combine_chunks()
    shingle_words = likeness.shingle_words
    shingle_sets = [
        shingles
        for rows in slice_by_text_bytes(texts)
        for shingles in build_shingle_sets(texts[rows], shingle_words)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tile = tile.select(["label", "outside"]).filter(sizes > 0)
    sizes = sizes[sizes > 0]
    offsets = np.cumsum(sizes) - sizes
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy().astype(np.intp)

    labels = tile["label"].to_numpy()
    merged_labels = labels.copy()
    for hub in np.flatnonzero(tile["outside"].to_numpy()):
        if (merged_labels == merged_labels[hub]).all():
            break
        in_hub = np.zeros(len(encoded.dictionary), bool)
        in_hub[shingle_ids[offsets[hub] : offsets[hub] + sizes[hub]]] = True
        shared = np.add.reduceat(in_hub[shingle_ids], offsets, dtype=np.int64)
        matched_labels = merged_labels[likeness.is_met(shared, sizes + sizes[hub])]
        merged_labels[np.isin(merged_labels, matched_labels)] = matched_labels.min()
    old_labels, rows = np.unique(labels, return_index=True)
    return pa.table({"a": merged_labels[rows], "b": old_labels}).filter(
        merged_labels[rows] != old_labels
    )
