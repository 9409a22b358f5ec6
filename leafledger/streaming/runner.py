"""Shared setup for streaming queries: checkpoint locations, output paths and triggers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from leafledger.operators.lineage import new_scratch_path
from leafledger.session import settings
from leafledger.sources.stored import StoredTable
from leafledger.streaming.copies import LineHistory, line_number_range

BatchWriter = Callable[[DataFrame, int], None]

# Micro-batches need adaptive query execution to split skewed keys, and to keep a small cached
# result from being written as one file per shuffle partition.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class Stream:
    """Base class for streams that store their output and checkpoint under ``location``.

    ``location`` defaults to a new scratch directory. With a trigger ``interval`` such as
    ``"1 minute"``, the query runs until stopped. Without one, it processes the available data and
    terminates, which suits scheduled jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        interval: str | None = None,
    ):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "stream"))
        self.interval = interval

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _stored(self, name: str, schema_ddl: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name), StructType.fromDDL(schema_ddl))

    def _history(
        self, name: str, lines: DataFrame, range_expr: Column | None = None
    ) -> LineHistory:
        range_expr = line_number_range() if range_expr is None else range_expr
        return LineHistory(
            self.spark, self.path(name), lines.schema.toNullable(), range_expr
        )

    def _kept_from_first_start(self, name: str, df: DataFrame) -> DataFrame:
        """Return a snapshot of static ``df`` from the first run, so restarts see the same data."""
        snapshot = StoredTable(self.spark, self.path(name), df.schema)
        snapshot.append(df, "first-start")
        return snapshot.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=self.path("checkpoint")
        )

    def _for_each_batch(
        self, df: DataFrame, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch. A restart may replay the last batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with settings(batch_df.sparkSession, _BATCH_SETTINGS):
                write_batch(batch_df, batch_id)

        return self._start(df.writeStream.foreachBatch(process_batch))


def batch_load_name(batch_id: int) -> str:
    """Return a deterministic load name for a micro-batch, so replayed writes are idempotent."""
    return f"batch-{batch_id:010d}"
