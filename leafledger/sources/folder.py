"""An input folder with one Parquet file or directory per table, named ``<table>.parquet``."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from leafledger.schema import Queue, Table
from leafledger.sources.filesystem import FileSystem


class SchemaMismatch(ValueError):
    """Raised when the data's columns or types differ from the table's declared schema."""


class Folder:
    """Reads tables and queues with their declared schemas, in batch or streaming mode."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def path_of(self, table: Table | Queue) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table | Queue) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path_of(table))

    def stream(
        self, table: Table | Queue, max_bytes_per_trigger: int = 64 << 30
    ) -> DataFrame:
        """Stream the table's files, processing any backlog in size-limited micro-batches."""
        path = self.path_of(table)
        if FileSystem(self.spark, path).is_file(path):
            # The file source requires a directory or a glob, so match the single file with a glob.
            path = f"{self.path}/{{{table.name}.parquet}}"
        # By default, Spark ignores files more than a week older than the newest one.
        options = {"maxBytesPerTrigger": max_bytes_per_trigger, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(table.schema).options(**options).parquet(path)
        )

    def fingerprint(self, table: Table) -> str:
        """Return a location-independent hash of the table's file names and total size."""
        path = self.path_of(table)
        file_names = sorted(
            file.rpartition("/")[2] for file in self.read(table).inputFiles()
        )
        hash_input = repr((file_names, FileSystem(self.spark, path).size(path)))
        return hashlib.sha256(hash_input.encode()).hexdigest()

    def verify(self, table: Table | Queue) -> None:
        """Refuse files that differ from the declaration; a missing column would read as null."""
        actual_schema = self.spark.read.parquet(
            self.path_of(table), mergeSchema=True
        ).schema
        if {(f.name, f.dataType) for f in actual_schema} != {
            (f.name, f.type) for f in table.fields
        }:
            raise SchemaMismatch(
                f"{table.name} is declared as {table.schema.simpleString()}, "
                f"but its files hold {actual_schema.simpleString()}"
            )


def read_tables(
    spark: SparkSession, path: str, *tables: Table | Queue
) -> list[DataFrame]:
    """Read several tables from an input folder, in the order given."""
    return [Folder(spark, path).read(table) for table in tables]
