"""Idempotent Parquet writes that can be retried without duplicating or losing rows."""

import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, input_file_name, lit, split
from pyspark.sql.types import StringType, StructField, StructType

from leafledger.operators.concurrency import run_concurrently
from leafledger.sources.filesystem import FileSystem

Validator = Callable[[DataFrame], None]

_REWRITE_PREFIX = "rewrite-"
_COMPACTED_PREFIX = "compacted-"
_MAX_KEYS_DIR = "_largest_keys"

# Spark would interpret other directory names as hidden paths, globs or partitions.
_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


def is_rewrite(load_name: str) -> bool:
    """Return whether a load came from a table overwrite, and so covers all earlier loads."""
    return load_name.startswith(_REWRITE_PREFIX)


def read_parquet_folders(
    spark: SparkSession, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read the given Parquet directories, returning an empty DataFrame if there are none."""
    if not paths:
        # A provably empty relation lets the optimizer eliminate joins and unions with it.
        null_cols = (
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(1).select(*null_cols).limit(0)
    return spark.read.schema(schema).parquet(*paths)


class StoredTable:
    """A versioned, single-writer Parquet table laid out as ``<path>/<version>/<load>/``.

    Each load is written to a staging directory and committed by renaming it, so it appears
    atomically and its name records that it was applied. An overwrite creates a new version. Older
    versions are retained because readers may still be using them.

    Compaction creates a version with all rows in one directory, plus an empty marker directory per
    load. A lineage index stored outside the version maps each key (the first column) to its load.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._files = FileSystem(spark, path)

    def current_folder(self) -> str:
        """Return the latest version's directory, creating the first version if needed."""
        version = self._version()
        if version == 0:
            self._files.make_folder(self._folder(1))
        return self._folder(max(version, 1))

    def loads(self) -> list[str]:
        """Return the sorted names of the committed loads."""
        return [
            name for name in self._names() if not name.startswith(_COMPACTED_PREFIX)
        ]

    def read(self, load_names: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given loads."""
        if load_names is None:
            return self._read(self._names())
        load_names, compacted_names = list(load_names), self._compacted()
        absorbed_loads = [
            name for name in load_names if compacted_names and self._is_empty(name)
        ]
        if not absorbed_loads:
            return self._read(load_names)
        lineage_df = self._origins().filter(col("load").isin(absorbed_loads))
        matched_df = self._read(compacted_names).join(
            lineage_df, self.schema[0].name, "left_semi"
        )
        return self._read(load_names).union(matched_df)

    def layout(self) -> tuple[str, str] | None:
        """Return the compacted layout and directory, or None unless the table is fully compacted."""
        compacted_names = self._compacted()
        if not (compacted_names and all(map(self._is_empty, self.loads()))):
            return None
        return compacted_names[0].removeprefix(_COMPACTED_PREFIX), *self.folders(
            compacted_names
        )

    def largest_key(self) -> int | None:
        """Return the maximum integer key (first column), caching it to avoid rescanning loads.

        Loads within a version are immutable and never removed, so loads scanned together each get
        a marker with their combined maximum. A crash between marker writes only costs a rescan.
        """
        version_dir = self._folder(self._version())
        markers = dict(
            name.rsplit("@", 1)
            for name in self._files.names(f"{version_dir}/{_MAX_KEYS_DIR}")
        )
        max_keys = [int(key) for key in markers.values()]
        unscanned_loads = [
            name for name in self._files.names(version_dir) if name not in markers
        ]
        if unscanned_loads:
            df = read_parquet_folders(
                self.spark,
                self.schema,
                [f"{version_dir}/{name}" for name in unscanned_loads],
            )
            if (max_key := df.agg(F.max(self.schema[0].name)).first()[0]) is not None:
                max_keys.append(max_key)
                for name in unscanned_loads:
                    self._files.make_folder(
                        f"{version_dir}/{_MAX_KEYS_DIR}/{name}@{max_key}"
                    )
        return max(max_keys, default=None)

    def folders(self, load_names: Iterable[str]) -> list[str]:
        version_dir = self._folder(self._version())
        return [f"{version_dir}/{load_name}" for load_name in load_names]

    def holds(self, load_name: str) -> bool:
        return self._files.exists(*self.folders([load_name]))

    def append(
        self, df: DataFrame, load_name: str, check: Validator | None = None
    ) -> None:
        """Append the rows, unless a load with this name already exists or ``check`` raises."""
        if not _LOAD_NAME_PATTERN.fullmatch(load_name) or load_name.startswith(
            _COMPACTED_PREFIX
        ):
            raise ValueError(f"{load_name!r} cannot name a load")
        target_dir = f"{self.current_folder()}/{load_name}"
        if not self._files.exists(target_dir):
            staging_dir = self._aside()
            self._write(df, staging_dir)
            if check:
                check(self.spark.read.schema(self.schema).parquet(staging_dir))
            self._files.rename(staging_dir, target_dir)

    def replace(self, df: DataFrame, absorbed: Iterable[str] = ()) -> None:
        """Overwrite the table, keeping an empty marker directory for each ``absorbed`` load."""
        staging_dir = self._aside()
        self._write(df, f"{staging_dir}/{_REWRITE_PREFIX}{self._version() + 1:06d}")
        self._start_version(staging_dir, absorbed)

    def compact(self, layout: str, write_fn: Callable[[DataFrame, str], None]) -> None:
        """Compact all rows into a new directory with ``write_fn``. Loads stay individually readable."""
        staging_dir = self._aside()
        load_names = self.loads()
        lineage_id = uuid.uuid4().hex
        load_col = element_at(split(input_file_name(), "/"), -2).alias("load")
        lineage_df = (
            self._read(load_names)
            .select(self.schema[0].name, load_col)
            .union(self._origins())
        )
        run_concurrently(
            self.spark,
            lambda: write_fn(self.read(), f"{staging_dir}/{_COMPACTED_PREFIX}{layout}"),
            lambda: lineage_df.write.parquet(f"{self.path}/_origins/{lineage_id}"),
        )
        self._files.make_folder(f"{staging_dir}/_origins/{lineage_id}")
        self._start_version(staging_dir, load_names)

    def adopt(self, staging_dir: str, load_name: str) -> str:
        """Commit a staged directory as a load, unless the load exists, and return the load's path."""
        target_dir = f"{self.current_folder()}/{load_name}"
        if not self._files.exists(target_dir):
            self._files.rename(staging_dir, target_dir)
        return target_dir

    def _names(self) -> list[str]:
        return self._files.names(self._folder(self._version()))

    def _compacted(self) -> list[str]:
        return [name for name in self._names() if name.startswith(_COMPACTED_PREFIX)]

    def _is_empty(self, load_name: str) -> bool:
        return not self._files.names(*self.folders([load_name]))

    def _read(self, names: Iterable[str]) -> DataFrame:
        return read_parquet_folders(self.spark, self.schema, self.folders(names))

    def _origins(self) -> DataFrame:
        names = self._files.names(*self.folders(["_origins"]))
        schema = StructType([self.schema[0], StructField("load", StringType())])
        return read_parquet_folders(
            self.spark, schema, [f"{self.path}/_origins/{name}" for name in names]
        )

    def _start_version(self, staging_dir: str, absorbed: Iterable[str]) -> None:
        for load_name in absorbed:
            self._files.make_folder(f"{staging_dir}/{load_name}")
        self._files.rename(staging_dir, self._folder(self._version() + 1))

    def _version(self) -> int:
        return max((int(name[1:]) for name in self._files.names(self.path)), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _aside(self) -> str:
        return f"{self.path}/_writing/{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, path: str) -> None:
        df.select(*self.schema.names).to(self.schema).write.parquet(path)
