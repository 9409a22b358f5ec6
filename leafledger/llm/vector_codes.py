"""Compress vectors to a few bytes with product quantisation (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in that subspace's codebook. Codebooks are trained on all rows with Lloyd's
algorithm: tasks assign subvectors using Orchard's algorithm and emit only per-centroid sums.

All arithmetic uses integers, so the result does not depend on how the rows are partitioned.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, lit, size

from leafledger.llm.batches import Batches, pack_runs
from leafledger.llm.orchard import NearestEntries, NeighbourLists
from leafledger.llm.vectors import as_matrix, fixed_point, is_finite
from leafledger.operators.lineage import materialize

MAX_ERROR = 2**63 - 1

_MAX_CODEBOOK_SIZE = 256


@dataclass(frozen=True)
class Codebooks:
    """Codebook ``entries`` indexed by subspace, centroid and component, in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        num_subspaces: int = 8,
        num_centroids: int = 16,
        iterations: int = 6,
        scale: int = 4096,
    ) -> "Codebooks":
        """Fit ``num_centroids`` centroids per subspace on all (``vec_id``, ``embedding``) rows.

        Each component x is converted to floor(scale * x), clamped to the range of a long. Centroids
        are initialised from the rows with the lowest ids. Each iteration sets a centroid to the
        floored mean of its assigned subvectors, or leaves it unchanged if it has none.

        Null vectors and vectors with a null or non-finite component are skipped. Short and empty
        vectors are zero-padded to the smallest length that fits all vectors and splits evenly.
        Duplicate rows each count. Ties on id are broken by vector, and null ids sort last. With
        fewer than ``num_centroids`` rows there is one centroid per row, so empty input produces
        empty codebooks. Other columns are ignored.
        """
        if not 1 <= num_centroids <= _MAX_CODEBOOK_SIZE or num_subspaces < 1:
            raise ValueError(
                f"A code has at least one part, of 1 to {_MAX_CODEBOOK_SIZE} entries"
            )
        scaled_embedding = fixed_point(scale).alias("embedding")
        vectors_df = materialize(
            vectors_df.filter(is_finite()).select("vec_id", scaled_embedding)
        )
        max_dim = vectors_df.agg(F.max(size("embedding"))).first()[0] or 1
        sub_dim = math.ceil(max_dim / num_subspaces)
        seeds = (
            vectors_df.orderBy(asc_nulls_last("vec_id"), "embedding")
            .limit(num_centroids)
            .toArrow()
        )
        codebooks = cls(
            _split_subvectors(seeds["embedding"], num_subspaces, sub_dim), scale
        )
        for _ in range(iterations if len(seeds) else 0):
            codebooks = codebooks._improved(vectors_df.select("embedding"))
        return codebooks

    def encode(self, vectors_df: DataFrame) -> DataFrame:
        """Return rows with a valid ``embedding``, adding its ``code`` and quantisation ``error``.

        The code has one byte per subspace: the index of the nearest centroid, with ties going to
        the lowest index. The error is the sum of squared distances, capped at the maximum long.
        Components beyond the codebooks' dimension are ignored. Existing ``code`` and ``error``
        columns are overwritten, and other columns are preserved. Empty codebooks produce no rows.
        """
        encode_udf = arrow_udf(
            lambda batch: self._encode(batch), "struct<code: binary, error: long>"
        )
        return (
            vectors_df.filter(is_finite() & lit(self.entries.size > 0))
            .withColumn("code", encode_udf(fixed_point(self.scale)))
            .withColumns({"code": col("code.code"), "error": col("code.error")})
        )

    def decode(self, codes_df: DataFrame) -> DataFrame:
        """Set ``embedding`` to the vector reconstructed from ``code``, or null for a null code."""

        def decode_batch(codes: pa.Array) -> pa.Array:
            subspaces = np.arange(len(self.entries))
            vectors = (
                (
                    None
                    if code is None
                    else self.entries[subspaces, list(code)].ravel() / self.scale
                )
                for code in codes.to_pylist()
            )
            return pa.array(vectors, pa.list_(pa.float64()))

        return codes_df.withColumn(
            "embedding", arrow_udf(decode_batch, "array<double>")("code")
        )

    def sha256(self) -> str:
        """Return a digest of the centroids, for matching codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def _improved(self, vectors_df: DataFrame) -> "Codebooks":
        """Run one Lloyd iteration, collecting one row per component of each centroid in use."""
        sums_df = (
            vectors_df.mapInArrow(
                self._sum_by_entry, "cell long, total decimal(38, 0), members long"
            )
            .groupBy("cell")
            .agg(F.sum("total"), F.sum("members"))
        )
        centroids = self.entries.copy()
        for flat_index, total, count in sums_df.collect():
            centroids.flat[flat_index] = int(total) // count
        return Codebooks(centroids, self.scale)

    def _sum_by_entry(self, batches: Batches) -> Batches:
        totals = np.zeros(self.entries.shape, object)
        counts = np.zeros_like(self.entries)
        for batch in batches:
            for subspace, (points, nearest) in enumerate(
                self._assign(batch["embedding"])
            ):
                sums = np.zeros(totals[subspace].shape, points.dtype)
                np.add.at(sums, nearest.entry, points)
                totals[subspace] += sums.astype(object)
                counts[subspace] += np.bincount(nearest.entry, minlength=len(sums))[
                    :, None
                ]
        nonempty = np.flatnonzero(counts)
        total = pa.array(totals.flat[nonempty].tolist(), pa.decimal128(38, 0))
        yield pa.record_batch(
            {"cell": nonempty, "total": total, "members": counts.flat[nonempty]}
        )

    def _encode(self, vectors: pa.Array) -> pa.StructArray:
        assignments = [nearest for _, nearest in self._assign(vectors)]
        indices = np.column_stack([nearest.entry for nearest in assignments]).astype(
            np.uint8
        )
        _, codes = pack_runs(
            np.arange(indices.size) // len(assignments), indices.ravel()
        )
        errors = np.minimum(sum(nearest.distance for nearest in assignments), MAX_ERROR)
        return pa.StructArray.from_arrays(
            [codes, errors.astype(np.int64)], ["code", "error"]
        )

    def _assign(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, NearestEntries]]:
        """Yield each subspace's subvectors and their nearest centroids.

        Falls back to Python integers when int64 could overflow.
        """
        num_subspaces, _, sub_dim = self.entries.shape
        points, codebooks = (
            _split_subvectors(vectors, num_subspaces, sub_dim),
            self._lists,
        )
        max_abs = max(
            np.abs(arr.astype(float)).max(initial=0) for arr in (points, self.entries)
        )
        if 4 * num_subspaces * sub_dim * (2 * max_abs) ** 2 >= MAX_ERROR / 2:
            points, codebooks = points.astype(object), map(
                NeighbourLists, self.entries.astype(object)
            )
        return (
            (subvecs, codebook.nearest(subvecs))
            for subvecs, codebook in zip(points, codebooks)
        )

    @cached_property
    def _lists(self) -> list[NeighbourLists]:
        return [NeighbourLists(centroids) for centroids in self.entries]


def _split_subvectors(
    vectors: pa.Array | pa.ChunkedArray, num_subspaces: int, sub_dim: int
) -> np.ndarray:
    """Split vectors into an array of shape (num_subspaces, num_vectors, sub_dim)."""
    matrix = as_matrix(vectors, num_subspaces * sub_dim, np.int64)
    return matrix.reshape(len(matrix), num_subspaces, sub_dim).swapaxes(0, 1).copy()
