"""Incremental sessionization of the audit log by user.

``session_window`` would shuffle all of a user's rows to one task and, without a watermark, must
emit every session in every batch. Instead, rows are pre-aggregated into time buckets, which bounds
each user's row count by the time range, and only the sessions changed by a batch are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from leafledger.functions.dates import time_bucket
from leafledger.functions.nulls import all_not_null
from leafledger.operators.joins import join_totals, union_all
from leafledger.operators.lineage import cached
from leafledger.schema import INSERT_ACTION
from leafledger.streaming.upserts import UpsertingStream


def aggregate_activity_spans(audit_log: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate audit log rows by user and time bucket.

    Buckets are ``gap`` wide, so a user's rows in one bucket always belong to the same session.
    """
    return (
        audit_log.filter(all_not_null("usuario", "fecha_hora"))
        .groupBy(
            "usuario",
            time_bucket(col("fecha_hora"), int(gap.total_seconds())).alias("slot"),
        )
        .agg(
            F.min("fecha_hora").alias("first_entry"),
            F.max("fecha_hora").alias("last_entry"),
            count("*").alias("entries"),
            count_if(col("accion") == INSERT_ACTION).alias("inserts"),
        )
        .drop("slot")
    )


def compute_session_changes(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new ``spans`` into the stored ``sessions`` and return the rows to upsert.

    The result contains every session that gained rows. A stored session that now starts earlier, or
    was merged into the previous one, also gets a tombstone (``entries = 0``) at its old start time.
    """
    user_window = Window.partitionBy("usuario").orderBy("first_entry", "is_new")
    previous_end = F.max("last_entry").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = previous_end.isNull() | (col("first_entry") > previous_end + gap)
    session_window = Window.partitionBy("usuario", "session")
    intervals = union_all(
        [
            sessions.withColumn("is_new", lit(False)),
            spans.withColumn("is_new", lit(True)),
        ]
    )
    return (
        intervals.withColumn("opens", is_session_start)
        .withColumn("session", count_if("opens").over(user_window))
        .withColumns(
            {
                "changed": bool_or("is_new").over(session_window),
                "last_entry": F.max("last_entry").over(session_window),
                "entries": when(
                    col("opens"), F.sum("entries").over(session_window)
                ).otherwise(0),
                "inserts": F.sum("inserts").over(session_window),
            }
        )
        .filter("changed AND (opens OR NOT is_new)")
        .select(*sessions.columns)
    )


class AuditSessions(UpsertingStream):
    """Tracks user sessions, which end after inactivity longer than ``gap``.

    A late-arriving row may merge two sessions.
    """

    columns = """usuario string, first_entry timestamp_ntz, last_entry timestamp_ntz,
        entries bigint, inserts bigint"""
    key = ("usuario", "first_entry")

    def start(
        self, audit_log: DataFrame, gap: timedelta = timedelta(minutes=30)
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(aggregate_activity_spans(batch_df, gap)) as spans:
                candidate_sessions = self._latest(
                    lambda df: _filter_extendable_sessions(df, spans, gap)
                )
                self._upsert(
                    compute_session_changes(
                        _drop_tombstones(candidate_sessions), spans, gap
                    ),
                    batch_id,
                )

        return self._for_each_batch(
            audit_log.select("usuario", "fecha_hora", "accion"), write_batch
        )

    def read(self) -> DataFrame:
        return _drop_tombstones(self._latest())


def _filter_extendable_sessions(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Keep the stored sessions that end late enough to be extended by a new span of the same user.

    A session's end time never decreases, so a stale version is never kept without its newer one.
    """
    earliest_starts = (
        spans.groupBy("usuario").agg(F.min("first_entry")).toDF("account", "earliest")
    )
    is_extendable = expr("usuario = account") & (
        col("last_entry") + gap >= col("earliest")
    )
    return join_totals(sessions, earliest_starts, is_extendable, "left_semi")


def _drop_tombstones(sessions: DataFrame) -> DataFrame:
    return sessions.filter("entries > 0").drop("batch_id")
