"""The persistent database: a directory of tables registered in a catalog namespace."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafledger.operators.lineage import new_scratch_path
from leafledger.schema import Queue, Table
from leafledger.sources import catalog
from leafledger.sources.filesystem import FileSystem
from leafledger.sources.folder import Folder
from leafledger.sources.stored import Validator, StoredTable

_SORTED_LAYOUT = "sorted"
_BUCKETS_PREFIX = "buckets-"

# Small pages and row groups improve data skipping for key lookups.
_FINE_GRAINED_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 2000,
    "parquet.block.size": 32 << 20,
}


class Database:
    """Opens or creates the database at ``location``, defaulting to a new scratch database.

    All state is persisted in its directory, so a new session can resume where another stopped.
    Writes are not validated here; ``leafledger.plans`` enforces the constraints on new records.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespace: str | None = None,
    ):
        location = str(location or new_scratch_path(spark, "database"))
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        self.namespace = namespace or catalog.namespace_for("database", self.location)
        catalog.create_namespace(spark, self.namespace, self.location)

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return catalog.qualify_name(self.namespace, table.name)

    def holds(self, table: Table) -> bool:
        return self.files.exists(self._path(table))

    def register(self, table: Table) -> None:
        """Register the table in the catalog, creating an empty one if it does not exist."""
        version_dir = self._stored(table).current_folder()
        catalog.register_table(self.spark, self.namespace, table, version_dir)

    def read(self, table: Table, load_names: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given loads. Later writes are not visible."""
        stored_table = self._stored(table)
        layout, compacted_dir = (load_names is None and stored_table.layout()) or (
            "",
            None,
        )
        if layout.startswith(_BUCKETS_PREFIX):
            num_buckets = int(layout.removeprefix(_BUCKETS_PREFIX))
            return catalog.read_bucketed_table(
                self.spark, self.namespace, table, compacted_dir, num_buckets
            )
        return stored_table.read(load_names)

    def loads(self, table: Table) -> list[str]:
        return self._stored(table).loads()

    def largest_key(
        self, table: Table, reserved_keys_df: DataFrame | None = None
    ) -> int:
        """Return the maximum key across the table and ``reserved_keys_df``, or 0 if there is none."""
        max_keys = {self._stored(table).largest_key()}
        if reserved_keys_df is not None:
            max_keys.add(reserved_keys_df.agg(F.max(table.key)).first()[0])
        return max(max_keys - {None}, default=0)

    def append(
        self,
        table: Table,
        df: DataFrame,
        load_name: str,
        check: Validator | None = None,
    ) -> None:
        """Append the rows as one load, unless a load with this name was already committed.

        ``check`` runs on the staged rows before the commit and may raise to abort it.
        """
        self._stored(table).append(df, load_name, check)
        self.register(table)

    def replace(
        self, table: Table, df: DataFrame, absorbed: Iterable[str] = ()
    ) -> None:
        """Atomically overwrite the table, marking earlier and ``absorbed`` loads as committed."""
        stored_table = self._stored(table)
        stored_table.replace(df, absorbed=[*stored_table.loads(), *absorbed])
        self.register(table)

    def sort(self, table: Table, get_num_files: Callable[[int], int]) -> None:
        """Rewrite the table sorted by key into ``get_num_files(row_count)`` files.

        Row contents are unchanged. This is a no-op if no rows were added since the last sort.
        """

        def write_sorted(df: DataFrame, path: str) -> None:
            partitioned_df = df.repartitionByRange(get_num_files(df.count()), table.key)
            partitioned_df.sortWithinPartitions(table.key).write.options(
                **_FINE_GRAINED_PARQUET_OPTIONS
            ).parquet(path)

        self._compact(table, _SORTED_LAYOUT, write_sorted)

    def bucket(self, table: Table, num_buckets: int) -> None:
        """Like ``sort``, but bucket by key so that joins on it avoid shuffling the table.

        ``read`` uses the bucketing until more rows are appended.
        """

        def write_buckets(df: DataFrame, path: str) -> None:
            catalog.write_bucketed_table(df, self.namespace, table, path, num_buckets)

        self._compact(table, f"{_BUCKETS_PREFIX}{num_buckets}", write_buckets)

    def rename(self, old_table: Table, new_table: Table) -> None:
        """Rename a table without rewriting its data."""
        self.files.rename(self._path(old_table), self._path(new_table))
        catalog.rename_table(self.spark, self.namespace, old_table.name, new_table.name)
        self.register(new_table)

    def _compact(
        self, table: Table, layout: str, write_fn: Callable[[DataFrame, str], None]
    ) -> None:
        stored_table = self._stored(table)
        if stored_table.loads() and layout not in (stored_table.layout() or ()):
            stored_table.compact(layout, write_fn)
        self.register(table)

    def _path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _stored(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, self._path(table), table.schema)


class StoredOrInput:
    """Reads a table from the database if it has been loaded, falling back to the input folder.

    This lets a job modify one table without copying the others just for key lookups.
    """

    def __init__(self, database: Database, folder: Folder):
        self.spark = database.spark
        self._database = database
        self._folder = folder

    def read(self, table: Table | Queue) -> DataFrame:
        is_loaded = isinstance(table, Table) and self._database.loads(table)
        return (self._database if is_loaded else self._folder).read(table)
