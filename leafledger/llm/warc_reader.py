"""Read WARC archives in parallel byte ranges by verifying the chain of record boundaries.

A task that starts mid-file cannot trust an apparent record header, because a payload may embed a
record or a whole archive. However, each record gives the offset of the next and the first starts
the file, so the real records are those reachable from offset 0.

1. Each range emits all its candidate records with the offsets of their successors.
2. Pointer jumping resolves the chain: first within each range, giving every candidate the offset
   at which its chain exits the range, and then across ranges using joins.
3. Each segment of the chain is read directly from its file, so payloads are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.llm.warc_format import FileRange
from leafledger.operators.joins import join_totals
from leafledger.operators.lineage import materialize

RANGE_BYTES = 8 << 20
_RANGES_PER_TASK = 16

_LOCATION_COLUMNS = ["file", "offset"]
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read uncompressed or gzipped WARC records from a file, directory or glob pattern.

    The columns are ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``,
    ``fields`` (all headers, keyed by lowercase name) and ``payload``. Missing fields are null.
    Records may be of any length. An invalid record on the chain, such as a truncated one, produces
    a row of type ``damaged`` with its offset; records after it may be missing. Empty files and
    directories produce no rows.
    """
    listing = spark.read.format("binaryFile").load(path).where("length > 0")
    files = materialize(
        listing.select(col("path").alias("file"), col("length").alias("size"))
    )
    range_counts = ceil(col("size") / range_bytes)
    total_ranges, max_ranges = files.agg(
        F.sum(range_counts), F.max(range_counts)
    ).first()
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        (total_ranges or 0) // _RANGES_PER_TASK,
    )
    num_partitions = min(num_partitions, total_ranges or 1)

    starts = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    candidates = (
        files.withColumn("start", starts)
        .withColumn("end", least(col("start") + range_bytes, "size"))
        .repartition(num_partitions)
        .mapInArrow(_emit_candidates, "file string, size long, offset long, exit long")
    )
    segments = _filter_reachable_entries(
        _entries(files, materialize(candidates)), max_ranges or 0
    )
    return segments.repartition(num_partitions).mapInArrow(
        _read_segments, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, or null if it is missing."""
    is_revisit = col("record_type") == "revisit"
    revisits = records.where(is_revisit)
    originals = (
        records.where("record_type = 'response'")
        .select(col("record_id").alias("refers_to"), *columns)
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved = join_totals(revisits.drop(*columns), originals, "refers_to", "left")
    return records.where(~is_revisit.eqNullSafe(True)).unionByName(resolved)


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark path to an Arrow file system and a path within it."""
    scheme, _, rest = path.partition(":")
    authority, slash, name = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest)
    )
    fs, root = FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{authority}/")
    return fs, root.rstrip("/") + slash + name


def _emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        fs, fs_path = resolve_file_system(split["file"])
        with fs.open_input_file(fs_path) as file:
            candidates = list(
                FileRange(file, split["start"], split["end"]).candidates()
            )
        if candidates:
            offsets, successors = np.array(candidates, np.int64).T
            columns = {
                key: pa.repeat(split[key], len(candidates)) for key in ("file", "size")
            }
            columns |= {
                "offset": offsets,
                "exit": _find_exit_offsets(offsets, successors),
            }
            yield pa.record_batch(columns)


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the first offset on each candidate's chain that is not a candidate in this range."""
    indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[indices] == successors, indices, np.arange(len(offsets))
    )
    for _ in range(len(offsets).bit_length()):
        pointers = pointers[pointers]
    return successors[pointers]


def _entries(files: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the offsets where a chain enters a range. ``exit`` is null if no candidate matches."""
    exit_offsets = candidates.where("exit < size").select(
        "file", col("exit").alias("offset")
    )
    offsets = exit_offsets.union(files.select("file", lit(0))).distinct()
    return offsets.join(candidates, _LOCATION_COLUMNS, "left").select(
        *_LOCATION_COLUMNS, "exit"
    )


def _filter_reachable_entries(entries: DataFrame, max_ranges: int) -> DataFrame:
    """Keep the entries reachable from offset 0, for files of at most ``max_ranges`` ranges.

    In each iteration, reached entries mark their targets and every pointer doubles its span. After
    n iterations, exactly the first 2 ** n entries of each chain are marked. A chain has at most
    one entry per range, plus one where it breaks.
    """
    state = entries.withColumns({"pointer": col("exit"), "reached": col("offset") == 0})
    for _ in range(max_ranges.bit_length()):
        state = materialize(state)
        targets = state.where("reached").selectExpr(
            "file", "pointer AS offset", "true AS marked"
        )
        next_hops = state.selectExpr("file", "offset AS pointer", "pointer AS further")
        state = (
            state.join(targets, _LOCATION_COLUMNS, "left")
            .join(next_hops, ["file", "pointer"], "left")
            .selectExpr(
                *_LOCATION_COLUMNS,
                "exit",
                "further AS pointer",
                "reached OR marked AS reached",
            )
        )
    return state.where("reached").select(*_LOCATION_COLUMNS, "exit")


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in (row for batch in batches for row in batch.to_pylist()):
        rows = list(_iter_records(segment["file"], segment["offset"], segment["exit"]))
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(path: str, offset: int, end: int | None) -> Iterator[dict]:
    if end is not None:
        fs, fs_path = resolve_file_system(path)
        with fs.open_input_file(fs_path) as file:
            segment = FileRange(file, offset, end)
            while offset < end and (record := segment.record_at(offset)):
                yield {
                    "file": path,
                    "offset": offset,
                    "record_type": record.fields.get("warc-type"),
                    "record_id": record.fields.get("warc-record-id"),
                    "refers_to": record.fields.get("warc-refers-to"),
                    "url": record.fields.get("warc-target-uri"),
                    "fields": list(record.fields.items()),
                    "payload": record.payload,
                }
                offset = record.successor
    if offset != end:
        yield {"file": path, "offset": offset, "record_type": "damaged"}
