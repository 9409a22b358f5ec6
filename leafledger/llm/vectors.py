"""Shared vector search utilities: input filtering and tiled comparison of queries with rows."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from leafledger.operators.joins import broadcast_if_small
from leafledger.operators.lineage import materialize

# Approximate maximum number of rows, and of queries, that one task holds in memory.
TILE_ROWS = 8192

_MAX_SCORES_PER_BATCH = 1 << 20


def is_finite() -> Column:
    """Check that ``embedding`` is not null and has no null, infinite or NaN component."""
    return forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)


def filter_valid_vectors(rows: DataFrame, element_type: str) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and a finite vector.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    return materialize(
        rows.where(col("vec_id").isNotNull() & is_finite())
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(col("embedding").cast(f"array<{element_type}>")).alias("embedding"))
    )


def fixed_point(scale: int) -> Column:
    """Quantize each ``embedding`` component x to floor(scale * x), or null if x is not finite."""

    def quantize(x: Column) -> Column:
        return when(F.abs(x) < math.inf, floor(x.cast("double") * scale))

    return transform("embedding", quantize)


def to_fixed_point(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    return vectors.withColumn("embedding", fixed_point(scale))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def query_slices(queries: int, rows: int) -> Iterator[slice]:
    """Slice the queries into batches that bound the size of the query-by-row score matrix."""
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(rows, 1))
    return (slice(start, start + batch_size) for start in range(0, queries, batch_size))


def kth_smallest(values: np.ndarray, k: int) -> np.ndarray:
    """Return a column vector of each row's kth smallest value, or its maximum if it has fewer."""
    index = min(k, values.shape[1]) - 1
    return np.partition(values, index, axis=1)[:, [index]]


def search_in_tiles(
    rows: DataFrame,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Iterator[dict]],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run ``search`` so that each query is compared with each row of its ``part`` exactly once.

    Within a part, both sides are split into blocks and the blocks are cross joined, so a whole part
    never has to fit in one task. Parts missing from either side are skipped.
    ``search`` receives two non-empty blocks sorted by ``vec_id`` and yields dicts of columns.
    """
    block_counts = _blocks(rows, tile_rows, "row_blocks"), _blocks(
        queries, tile_rows, "query_blocks"
    )
    parts = broadcast_if_small(block_counts[0].join(block_counts[1], "part"))
    rows, queries = rows.join(parts, "part"), queries.join(parts, "part")
    row_blocks = col("row_blocks")
    query_blocks = col("query_blocks")
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def hash_to_block(num_blocks: Column) -> Column:
        return pmod(xxhash64("vec_id"), num_blocks)

    def explode_blocks(num_blocks: Column) -> Column:
        return explode(sequence(lit(0), num_blocks - 1))

    def search_tile(row_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (row_block.num_rows and query_block.num_rows):
            return arrow_schema.empty_table()
        results = search(row_block.sort_by("vec_id"), query_block.sort_by("vec_id"))
        return pa.concat_tables(pa.table(columns, arrow_schema) for columns in results)

    rows = rows.withColumns(
        {
            "row_block": hash_to_block(row_blocks),
            "query_block": explode_blocks(query_blocks),
        }
    )
    queries = queries.withColumns(
        {
            "row_block": explode_blocks(row_blocks),
            "query_block": hash_to_block(query_blocks),
        }
    )
    rows, queries = (
        df.drop("row_blocks", "query_blocks").groupBy(
            "part", "row_block", "query_block"
        )
        for df in (rows, queries)
    )
    return rows.cogroup(queries).applyInArrow(search_tile, schema)


def top_k_per_query(candidates: DataFrame, order: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` rows with ``rank``. Spark limits them before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(order, "vec_id")
    return candidates.withColumn("rank", F.row_number().over(window)).where(
        col("rank") <= k
    )


def limit_duplicates(rows: DataFrame, dedup_key: Column, max_copies: int) -> DataFrame:
    """Keep at most ``max_copies`` of each vector. Duplicates always tie, and the lowest ids win.

    Spark applies the limit before the shuffle, so heavily duplicated vectors do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(dedup_key).orderBy("vec_id"))
    return (
        rows.withColumn("copy", row_number)
        .where(col("copy") <= max_copies)
        .drop("copy")
    )


def _blocks(df: DataFrame, tile_rows: int, output_col: str) -> DataFrame:
    return df.groupBy("part").agg(ceil(count("*") / tile_rows).alias(output_col))
