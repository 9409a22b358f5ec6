"""Helpers for processing Arrow batches in Spark tasks."""

import marshal
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text.
_TEXT_BYTES_PER_BATCH = 1 << 20

_LENGTH_BYTES = 4

Batches = Iterator[pa.RecordBatch]


def map_wide_rows(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` to rows containing full texts, releasing unused memory after each task."""

    def map_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(map_and_release, schema)


def slice_by_text_bytes(
    *columns: pa.Array, size: int = _TEXT_BYTES_PER_BATCH
) -> Iterator[slice]:
    """Return row slices of about ``size`` bytes of non-null text each, without splitting a text."""
    row_bytes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    slice_bytes = row_bytes.sum() // max(1, round(row_bytes.sum() / size)) + 1
    starts = np.flatnonzero(
        mark_run_starts((np.cumsum(row_bytes) - row_bytes) // slice_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(row_bytes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller ones based on the text size of the given columns."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(*(batch[name] for name in columns)):
            yield batch[row_slice]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(mark_run_starts(values), indices, 0)
    )


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pack_runs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, pa.BinaryArray]:
    """Return the key and the binary-packed values for each run of equal keys.

    Spark transfers binary data as is, whereas it converts lists element by element.
    """
    starts = np.flatnonzero(mark_run_starts(keys))
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return keys[starts], pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_runs(
    runs: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values packed by ``pack_runs`` and the length of each run."""
    run_lengths = pc.binary_length(runs).to_numpy() // dtype.itemsize
    return np.frombuffer(b"".join(runs.to_pylist()), dtype), run_lengths


def serialize_compressed(value: list | tuple | dict, level: int = 1) -> bytes:
    """Serialize and compress built-in Python values. The shuffle codec compresses prose poorly."""
    serialized = marshal.dumps(value)
    compressed = pa.Codec("zstd", level).compress(serialized, asbytes=True)
    return len(serialized).to_bytes(_LENGTH_BYTES, "little") + compressed


def deserialize_compressed(payload: bytes) -> list | tuple | dict:
    length = int.from_bytes(payload[:_LENGTH_BYTES], "little")
    return marshal.loads(
        pa.decompress(payload[_LENGTH_BYTES:], length, "zstd", asbytes=True)
    )
