"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. Pieces are then placed longest first, each in the
open sequence with the least free space that still fits it. A segment tree indexed by free space
finds that sequence in logarithmic time.

Pieces are distributed evenly across partitions, which are packed in parallel. Each partition has
the same length distribution, so the overhead is about one partially filled sequence per partition.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
)

from leafledger.llm.batches import map_wide_rows, split_batches
from leafledger.llm.texts import text_or_empty
from leafledger.llm.tokenizing import ID_TYPE, Encoder, read_tokenizer_definition

SEQUENCE_CAPACITY = 2048

_PIECES_PER_GROUP = 10_000
_ESTIMATED_BYTES_PER_TOKEN = 4
_SEQUENCE_BITS = 32


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Split documents with ``cut_into_pieces`` and assign sequences with ``pack_pieces``."""
    pieces = cut_into_pieces(documents, tokenizer, capacity, end_id)
    return pack_pieces(pieces, estimate_group_count(documents, capacity), capacity)


def cut_into_pieces(
    documents: DataFrame,
    tokenizer: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``capacity`` ids.

    The first piece holds the remainder, and the others are full. The output has ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (binary, 32-bit
    little-endian). A null or empty text produces only the end id. Every row is treated as a
    document, including duplicates and rows with a null id, since mixing upsamples documents on
    purpose. Other columns are ignored.
    """
    # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
    shared = documents.sparkSession.sparkContext.broadcast(
        (read_tokenizer_definition(tokenizer), {})
    )
    return map_wide_rows(
        documents.select(col("doc_id").cast("long"), text_or_empty()),
        partial(_tokenize_and_split, shared=shared, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def estimate_group_count(
    documents: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> int:
    """Estimate the number of packing partitions from text byte lengths, without tokenizing."""
    num_pieces = 1 + octet_length(text_or_empty()) / (
        capacity * _ESTIMATED_BYTES_PER_TOKEN
    )
    return math.ceil(
        (documents.agg(F.sum(floor(num_pieces))).first()[0] or 1) / _PIECES_PER_GROUP
    )


def pack_pieces(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``.

    Each ``length`` must be between 1 and ``capacity``. Pieces are contiguous from offset 0, and
    ties in length are broken by ``doc_id`` and ``piece``. Existing ``sequence_id`` and ``offset``
    columns are overwritten, and all others are preserved. Empty input produces no sequences.
    """
    base_sequence_id = shiftleft(spark_partition_id().cast("long"), _SEQUENCE_BITS)
    sorted_pieces = (
        pieces.repartition(groups)
        .sortWithinPartitions(desc("length"), "doc_id", "piece")
        .withColumns({"sequence_id": base_sequence_id, "offset": lit(0).cast("long")})
    )
    return map_wide_rows(
        sorted_pieces,
        partial(_assign_to_sequences, capacity=capacity),
        sorted_pieces.schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by free space using a segment tree."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._occurs = [False] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add a piece to the best-fit sequence or a new one; return ``(sequence_id, offset)``."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of length {length} fits no sequence of {self._capacity}"
            )
        free_space = self._least_room(length)
        if free_space is None:
            sequence_id = self._opened
            free_space = self._capacity
            self._opened += 1
        else:
            sequence_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(sequence_id)
            self._refresh(free_space - length)
        return sequence_id, self._capacity - free_space

    def _least_room(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None if there is none.

        Ascends to the first marked subtree at or after ``length``, then descends to its leftmost
        marked leaf.
        """
        node = self._leaves + length
        while not self._occurs[node]:
            while node % 2:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occurs[2 * node] else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        has_sequences = bool(self._with_room[free_space])
        while node and self._occurs[node] != has_sequences:
            self._occurs[node] = has_sequences
            has_sequences = has_sequences or self._occurs[node ^ 1]
            node //= 2


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    definition, cache = shared.value
    if not cache:
        cache["encoder"] = Encoder(definition)
    encoder = cache["encoder"]
    end_token = np.array([end_id], ID_TYPE)
    for batch in split_batches(batches, "text"):
        pieces = []
        for row_index, text_ids in enumerate(encoder.encode(batch["text"])):
            ids = np.concatenate([text_ids, end_token])
            first_end = len(text_ids) % capacity + 1
            for piece_index, end in enumerate(range(first_end, len(ids) + 1, capacity)):
                start = max(0, end - capacity)
                pieces.append(
                    (
                        row_index,
                        piece_index,
                        start,
                        end - start,
                        ids[start:end].tobytes(),
                    )
                )
        row_indices, piece_indices, starts, lengths, token_bytes = zip(*pieces)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(pa.array(row_indices)),
                "piece": pa.array(piece_indices, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids": pa.array(token_bytes, pa.binary()),
            }
        )


def _assign_to_sequences(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of sorted pieces, keeping only the free space of open sequences in memory."""
    packer = BestFitPacker(capacity)
    for batch in batches:
        assignments = [packer.place(length) for length in batch["length"].to_pylist()]
        sequence_ids, offsets = np.array(assignments, np.int64).reshape(-1, 2).T
        updated_cols = {
            "sequence_id": batch["sequence_id"].to_numpy() + sequence_ids,
            "offset": offsets,
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_cols
        )
