"""Compact the small files produced by incremental loads, without changing any data.

Compaction writes a new table version that becomes visible only once it is complete. An interrupted
compaction therefore leaves the table unchanged, and later loads append to it as usual.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import broadcast_if_small, union_all
from leafledger.plans.journal import complete_pending_loads
from leafledger.schema import (
    AUDIT_LOG,
    DATE_TYPE,
    DELIVERIES,
    HARVESTS,
    TIMESTAMP_TYPE,
    SALES,
    TASKS,
    Table,
)
from leafledger.sources import Database

# Tables that every load appends to.
GROWING_TABLES = (HARVESTS, DELIVERIES, SALES, TASKS, AUDIT_LOG)

_MIN_ROWS_PER_FILE = 100_000
_TARGET_ROWS_PER_FILE = 10_000_000


def compact_tables(
    database: Database, tables: Sequence[Table] = GROWING_TABLES
) -> None:
    """Rewrite each table into a few files with disjoint key ranges, so lookups can skip data."""
    cores = database.spark.sparkContext.defaultParallelism

    def compute_file_count(row_count: int) -> int:
        return max(
            1,
            min(cores, row_count // _MIN_ROWS_PER_FILE),
            row_count // _TARGET_ROWS_PER_FILE,
        )

    for table in tables:
        complete_pending_loads(database, table)
    parallel_map(
        database.spark, lambda table: database.sort(table, compute_file_count), tables
    )


def bucket_tables(
    database: Database, tables: Sequence[Table], num_buckets: int | None = None
) -> None:
    """Bucket each table by its key so that later joins on it avoid a shuffle.

    ``num_buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    num_buckets = num_buckets or int(
        database.spark.conf.get("spark.sql.shuffle.partitions")
    )
    for table in tables:
        complete_pending_loads(database, table)
    parallel_map(
        database.spark, lambda table: database.bucket(table, num_buckets), tables
    )


def rows_by_file(
    database: Database, tables: Sequence[Table] = GROWING_TABLES
) -> DataFrame:
    """Return each row's table, key, date and 1-based file number, ordering files by minimum key."""

    def read_with_file_path(table: Table) -> DataFrame:
        date_cols = (
            col(field.name)
            for field in table.fields
            if field.type in (DATE_TYPE, TIMESTAMP_TYPE)
        )
        return database.spark.table(database.name_of(table)).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            next(date_cols, lit(None)).cast(DATE_TYPE).alias("row_date"),
            col("_metadata.file_path").alias("file"),
        )

    rows = union_all(map(read_with_file_path, tables))
    files = rows.groupBy("table_name", "file").agg(F.min("row_id").alias("lowest"))
    file_number = row_number().over(
        Window.partitionBy("table_name").orderBy("lowest", "file")
    )
    numbered_files = broadcast_if_small(
        files.select("file", file_number.alias("file_no"))
    )
    return rows.join(numbered_files, "file").drop("file")
