"""Exact top-k inner product search over a vector-approximation file (Weber et al., 1998).

Each dimension is quantized into equal-frequency cells, and the file stores a one-byte cell index
per dimension. Scanning the file gives lower and upper bounds on every score and prunes rows that
cannot be in the top k. The remaining candidates are scored with their exact vectors in order of
upper bound, until no unscored row can beat a query's kth result.

The file is scanned once, in random splits of increasing size. After each split, a query's kth
highest lower bound becomes the pruning threshold for all tiles of the next. Each split therefore
yields about the same number of candidates per query, regardless of its tile count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    floor,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    try_add,
    try_multiply,
    xxhash64,
    zip_with,
)

from leafledger.llm.vectors import (
    TILE_ROWS,
    as_matrix,
    top_k_per_query,
    limit_duplicates,
    kth_smallest,
    query_slices,
    search_in_tiles,
    filter_valid_vectors,
)
from leafledger.operators.lineage import materialize

# Each split multiplies the cumulative number of scanned rows by this factor.
_WAVE_GROWTH = 8

# Growth factor for the number of vectors fetched per unfinished query in each round.
_FETCH_GROWTH = 32
_MAX_RANK = 2**31 - 1

# Bounds are computed in doubles, so cells are widened by far more than their rounding error.
_RELATIVE_MARGIN = 1e-10
_LONG_LIMIT = 2.0**63

_BOUNDS_SCHEMA = "query_id long, vec_id long, bound double, assured double"


@dataclass(frozen=True)
class ApproximationFile:
    """Index of integer ``vectors``, their quantized ``cells``, and per-dimension cell ``edges``."""

    vectors: DataFrame
    cells: DataFrame
    edges: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, bits: int = 8) -> "ApproximationFile":
        """Index rows of ``vec_id`` and integer ``embedding`` with 2 ** bits cells per dimension.

        Rows with a null id, vector or component are dropped, and rows are deduplicated by id.
        Short and empty vectors are treated as zero-padded. Other columns are ignored.
        """
        if not 1 <= bits <= 8:
            raise ValueError("A cell number takes from 1 to 8 bits")
        vectors = filter_valid_vectors(vectors, "bigint")
        edges = _compute_cell_edges(vectors, 1 << bits)
        cells = vectors.withColumn("content", xxhash64("embedding")).mapInArrow(
            partial(_quantize_vectors, edges=edges),
            "vec_id long, content long, cells binary",
        )
        return cls(vectors, materialize(cells), edges)

    def search(
        self, queries: DataFrame, k: int = 10, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries have the same schema as indexed rows and never match their own id. The score is
        the inner product, clamped to the range of a long. Ties go to the lower id. A query with
        fewer than ``k`` candidates returns all of them, or no rows if it has none.
        """
        queries = filter_valid_vectors(queries, "bigint")
        pending = materialize(self.candidates(queries, k, tile_rows))
        top_k, fetch_size = None, 2 * k
        while True:
            scored = self._read(
                top_k_per_query(pending, desc("bound"), fetch_size), queries
            )
            scored = materialize(
                scored if top_k is None else scored.union(top_k.select(scored.columns))
            )
            top_k = top_k_per_query(scored, desc("score"), k)
            pending = _prune_candidates(
                pending, _get_top_k_thresholds(scored, "score", k)
            )
            pending = materialize(
                pending.join(scored, ["query_id", "vec_id"], "left_anti")
            )
            if pending.isEmpty():
                return top_k.select("query_id", "rank", "vec_id", "score")
            fetch_size = min(fetch_size * _FETCH_GROWTH, _MAX_RANK)

    def candidates(
        self, queries: DataFrame, k: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return ``query_id``, ``vec_id`` and the score's upper ``bound`` for top-k candidates.

        A row is a candidate if fewer than k others are guaranteed to outrank it. The result does
        not depend on the tile size.
        """
        scan = partial(_scan_cells, edges=self.edges, k=k)
        bounds = queries.sparkSession.createDataFrame([], _BOUNDS_SCHEMA).limit(0)
        queries = queries.select("vec_id", "embedding", lit(0).alias("part"))
        for split in self._waves(k, tile_rows):
            thresholds = _get_top_k_thresholds(bounds, "assured", k).withColumnRenamed(
                "query_id", "vec_id"
            )
            scan_queries = queries.join(thresholds, "vec_id", "left")
            split_bounds = search_in_tiles(
                split, scan_queries, scan, _BOUNDS_SCHEMA, tile_rows
            )
            bounds = bounds.union(materialize(split_bounds))
        candidates = _prune_candidates(
            bounds, _get_top_k_thresholds(bounds, "assured", k)
        )
        return candidates.select("query_id", "vec_id", floor("bound").alias("bound"))

    def _waves(self, k: int, tile_rows: int) -> list[DataFrame]:
        """Divide the file into random splits of increasing size, the first fitting in one tile."""
        num_tiles = max(1.0, self.cells.count() / tile_rows)
        max_split_id = math.ceil(math.log(num_tiles, _WAVE_GROWTH))
        bucket = pmod(xxhash64("vec_id", "content"), _WAVE_GROWTH**max_split_id)
        split_id = sum(
            ((bucket >= _WAVE_GROWTH**n).cast("int") for n in range(max_split_id)),
            lit(0),
        )
        cells = limit_duplicates(self.cells, col("content"), k + 1).withColumn(
            "wave", split_id
        )
        cells = materialize(cells.drop("content"), folders_by="wave").withColumn(
            "part", lit(0)
        )
        return [cells.filter(col("wave") == i) for i in range(max_split_id + 1)]

    def _read(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        queries = queries.toDF("query_id", "query")
        pairs = candidates.join(self.vectors, "vec_id").join(queries, "query_id")
        score = coalesce(_inner_product("bigint"), floor(_inner_product("double")))
        return pairs.select("query_id", "vec_id", score.alias("score"))


def _inner_product(kind: str) -> Column:
    """Return the inner product of ``embedding`` and ``query``, or null if it overflows ``kind``."""
    zero = lit(0).cast(kind)
    products = zip_with(
        "embedding",
        "query",
        lambda a, b: try_multiply(coalesce(a, zero), coalesce(b, zero)),
    )
    return aggregate(products, zero, lambda acc, product: try_add(acc, product))


def _get_top_k_thresholds(candidates: DataFrame, score: str, k: int) -> DataFrame:
    """Return each query's kth highest score (``bar``) and that row's vector id (``holder``)."""
    kth = top_k_per_query(candidates, desc(score), k).filter(col("rank") == k)
    return kth.select(
        "query_id", col(score).alias("bar"), col("vec_id").alias("holder")
    )


def _prune_candidates(rows: DataFrame, thresholds: DataFrame) -> DataFrame:
    return (
        rows.join(thresholds, "query_id", "left")
        .filter("bar IS NULL OR bound > bar OR (bound = bar AND vec_id <= holder)")
        .select(rows.columns)
    )


def _compute_cell_edges(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Compute per-dimension quantile edges over all rows, extending the range to include 0."""
    percentiles = (np.arange(1, num_cells) / num_cells).tolist()
    dimension_stats = (
        vectors.select(posexplode("embedding").alias("dimension", "value"))
        .groupBy("dimension")
        .agg(
            F.min("value"),
            percentile_approx("value", percentiles, 4 * num_cells),
            F.max("value"),
        )
        .collect()
    )
    edges = [
        [min(low, 0), *inner, max(high, 0)]
        for _, low, inner, high in sorted(dimension_stats)
    ]
    return np.array(edges, float).reshape(len(edges), num_cells + 1)


def _quantize_vectors(
    batches: Iterator[pa.RecordBatch], edges: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = as_matrix(batch["embedding"], len(edges))
        cells = np.zeros(values.shape, np.uint8)
        for dimension, boundaries in enumerate(edges):
            cells[:, dimension] = np.searchsorted(
                boundaries[1:-1], values[:, dimension]
            )
        packed = pa.array(map(bytes, cells), pa.binary())
        yield batch.select(["vec_id", "content"]).append_column("cells", packed)


def _scan_cells(
    rows: pa.Table, queries: pa.Table, edges: np.ndarray, k: int
) -> Iterator[dict]:
    """Yield score bounds per query, pruning rows that k others are guaranteed to outrank."""
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    packed = np.frombuffer(b"".join(rows["cells"].to_pylist()), np.uint8)
    cells = packed.reshape(len(ids), len(edges)).astype(np.intp)
    dimensions = np.arange(len(edges))
    low = edges[dimensions, cells]
    high = edges[dimensions, cells + 1]
    centres = (low + high) / 2
    radii = (high - low) / 2 + (np.abs(low) + np.abs(high)) * _RELATIVE_MARGIN
    query_vectors = as_matrix(queries["embedding"], len(edges))
    thresholds = queries["bar"].fill_null(-np.inf).to_numpy()[:, None]
    threshold_ids = queries["holder"].fill_null(0).to_numpy()[:, None]

    for batch in query_slices(len(query_ids), len(ids)):
        estimate = query_vectors[batch] @ centres.T
        max_error = np.abs(query_vectors[batch]) @ radii.T
        upper = np.floor(estimate + max_error).clip(-_LONG_LIMIT, _LONG_LIMIT)
        lower = np.ceil(estimate - max_error).clip(-_LONG_LIMIT, _LONG_LIMIT)
        is_not_self = query_ids[batch, None] != ids
        lower[~is_not_self] = -np.inf
        kth_lower = -kth_smallest(-lower, k)
        may_win_tie = (upper == kth_lower) & (
            np.cumsum(lower >= kth_lower, axis=1) <= k
        )
        meets_threshold = (upper > thresholds[batch]) | (
            (upper == thresholds[batch]) & (ids < threshold_ids[batch])
        )
        query_idx, row_idx = np.nonzero(
            is_not_self & meets_threshold & ((upper > kth_lower) | may_win_tie)
        )
        bounds = {
            "bound": upper[query_idx, row_idx],
            "assured": lower[query_idx, row_idx],
        }
        yield {"query_id": query_ids[batch][query_idx], "vec_id": ids[row_idx]} | bounds
