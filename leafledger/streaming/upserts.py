"""Upsert micro-batches into a stored result table by key."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from leafledger.operators.joins import union_all
from leafledger.sources.stored import StoredTable
from leafledger.streaming.runner import Stream, batch_load_name


def sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]


class UpsertingStream(Stream):
    """A stream that upserts into a merge-on-read table. Subclasses declare ``columns`` and ``key``.

    Each batch appends only the rows it changed, and readers take the latest row for each key.
    The table is compacted after ``compact_after`` batches, which bounds the versions per key.
    """

    columns: str
    key: tuple[str, ...]
    compact_after = 32

    def read(self) -> DataFrame:
        return self._latest().drop("batch_id")

    @property
    def _table(self) -> StoredTable:
        return self._stored("table", f"{self.columns}, batch_id bigint")

    def _start_from(self, initial_df: DataFrame) -> None:
        """Seed the table with its initial state, unless it has already been written to."""
        if not self._table.loads():
            self._table.append(initial_df.withColumn("batch_id", lit(-1)), "start")

    def _added_to_stored(
        self, batch_totals: DataFrame, *agg_exprs: Column
    ) -> DataFrame:
        """Merge a batch's totals with the stored rows for the same keys using ``agg_exprs``."""
        changed_keys = batch_totals.select(struct(*self.key).alias("changed"))
        is_changed = struct(*self.key) == col("changed")
        stored_totals = self._latest(
            lambda df: df.join(changed_keys, is_changed, "left_semi")
        )
        return (
            union_all([stored_totals, batch_totals]).groupBy(*self.key).agg(*agg_exprs)
        )

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write the changed rows (at most one per key), unless this batch was already written."""
        table = self._table
        load_name = batch_load_name(batch_id)
        table.append(updates_df.withColumn("batch_id", lit(batch_id)), load_name)
        if len(table.loads()) > self.compact_after:
            table.replace(self._latest(), absorbed=[load_name])

    def _latest(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key. ``prefilter`` drops unneeded keys before the shuffle."""
        table = self._table
        df = prefilter(table.read())
        if len(table.loads()) <= 1:
            return df
        value_columns = [name for name in df.columns if name not in self.key]
        latest = max_by(struct(*value_columns), "batch_id").alias("latest")
        return df.groupBy(*self.key).agg(latest).select(*self.key, "latest.*")
