"""Streaming deduplication of queued lines, with no limit on how late duplicates arrive.

A streaming ``dropDuplicates`` would keep every line number in state indefinitely and shuffle all
duplicates of a line to one task. Instead, previously seen lines are stored in Parquet, in one small
table per key range, and a batch reads only the ranges that its lines fall in. Its cost therefore
does not grow with the number of earlier batches.

Each range uses size-tiered compaction: a load is rewritten only if the merge at least doubles its
size. This keeps both write amplification and the number of loads per range logarithmic.
"""

import uuid
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod
from pyspark.sql.types import StructType

from leafledger.operators.concurrency import parallel_map
from leafledger.sources.filesystem import FileSystem
from leafledger.sources.stored import StoredTable, read_parquet_folders

# Blocks of line numbers map to ranges round-robin, bounding the ranges read even for sparse keys.
_LINES_PER_BLOCK = 1 << 22
_NUM_RANGES = 1024

_MERGED_PREFIX = "merged-"


def line_number_range() -> Column:
    return pmod(floor(col("id_fila") / _LINES_PER_BLOCK), lit(_NUM_RANGES))


def select_loads_to_merge(sizes: dict[str, int]) -> list[str]:
    """Select as many of the smallest loads as possible, with none over half their combined size."""
    load_names = sorted(sizes, key=sizes.get)
    running_totals = accumulate(map(sizes.get, load_names))
    counts = (
        n
        for n, total in enumerate(running_totals, 1)
        if n > 1 and 2 * sizes[load_names[n - 1]] <= total
    )
    return load_names[: max(counts, default=0)]


class LineHistory:
    """Persistent deduplication state: the lines that a stream has already seen.

    ``range_expr`` is an integer expression that must be equal for all duplicates of a line.
    """

    compact_after = 8

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, range_expr: Column
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._range_of = range_expr
        self._files = FileSystem(spark, path)

    def admit(self, batch_df: DataFrame, load_name: str) -> DataFrame:
        """Deduplicate the batch, then store and return the lines not seen in earlier batches.

        Idempotent: a replayed batch returns the same lines, even after a partial failure.
        """
        range_ids = self.ranges_of(batch_df)
        parallel_map(
            self._spark,
            lambda range_id: self._merge(self._table(range_id), load_name),
            range_ids,
        )
        new_df = batch_df.distinct().join(
            self.before(load_name, range_ids), "id_fila", "left_anti"
        )
        staging_dir = f"{self._path}/_writing/{uuid.uuid4().hex}"
        new_df.withColumn("range", self._range_of).write.parquet(
            staging_dir, partitionBy="range"
        )
        paths = [
            self._table(name.removeprefix("range=")).adopt(
                f"{staging_dir}/{name}", load_name
            )
            for name in self._files.names(staging_dir)
        ]
        return read_parquet_folders(batch_df.sparkSession, self._schema, paths)

    def before(self, load_name: str, range_ids: Iterable[int]) -> DataFrame:
        """Read the lines in the given ranges that were stored before the batch ``load_name``."""
        tables = map(self._table, range_ids)
        paths = [
            path
            for table in tables
            for path in table.folders(self._unmerged(table) - {load_name})
        ]
        return read_parquet_folders(self._spark, self._schema, paths)

    def ranges_of(self, lines_df: DataFrame) -> list[int]:
        return [row[0] for row in lines_df.select(self._range_of).distinct().collect()]

    def _table(self, range_id: int | str) -> StoredTable:
        return StoredTable(self._spark, f"{self._path}/range{range_id}", self._schema)

    def _unmerged(self, table: StoredTable) -> set[str]:
        """Return the active loads. A merged load supersedes its listed inputs as soon as it commits."""
        load_names = set(table.loads())
        merged_dirs = table.folders(
            name for name in load_names if name.startswith(_MERGED_PREFIX)
        )
        return load_names.difference(
            *(self._files.names(f"{path}/_parts") for path in merged_dirs)
        )

    def _merge(self, table: StoredTable, current_load: str) -> None:
        load_names = sorted(self._unmerged(table) - {current_load})
        sizes = zip(load_names, map(self._files.size, table.folders(load_names)))
        if len(load_names) > self.compact_after and (
            input_loads := select_loads_to_merge(dict(sizes))
        ):
            merged_name = f"{_MERGED_PREFIX}{uuid.uuid4().hex}"
            staging_dir = f"{self._path}/_writing/{merged_name}"
            table.read(input_loads).hint("rebalance").write.parquet(staging_dir)
            for input_load in input_loads:
                self._files.make_folder(f"{staging_dir}/_parts/{input_load}")
            # Superseded loads left by a crash would become active again once their replacement is merged.
            self._shelve_parts(table)
            table.adopt(staging_dir, merged_name)
            self._shelve_parts(table)

    def _shelve_parts(self, table: StoredTable) -> None:
        self._files.make_folder(f"{table.path}/_replaced")
        for load_name in set(table.loads()) - self._unmerged(table):
            self._files.rename(
                *table.folders([load_name]), f"{table.path}/_replaced/{load_name}"
            )
