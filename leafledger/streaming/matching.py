"""Match queued sales to the queued deliveries they reference, regardless of arrival order.

Spark's stream-stream join would keep all lines of a delivery in a single state partition
indefinitely. Instead, previously seen lines are stored in Parquet and each micro-batch joins its
new lines to them with a regular batch join, which splits a skewed delivery key across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, lit, sequence, unix_date
from pyspark.sql.streaming import StreamingQuery

from leafledger.functions.dates import time_bucket
from leafledger.sources.stored import StoredTable
from leafledger.streaming.runner import Stream, batch_load_name

_LINE_COLUMNS = ["id_entrega", "id_fila", "recibido"]


def join_sales_to_deliveries(
    sales: DataFrame, deliveries: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Join sale and delivery lines on ``id_entrega`` if received at most ``tolerance`` apart.

    The join key includes a time bucket, so only lines in the same or adjacent buckets are compared.
    """
    bucket_seconds = 2 * int(tolerance.total_seconds()) + 1
    sale_ts = col("sale_received")
    delivery_ts = col("delivery_received")
    candidate_buckets = sequence(
        time_bucket(delivery_ts - tolerance, bucket_seconds),
        time_bucket(delivery_ts + tolerance, bucket_seconds),
    )
    sales = sales.select(*_LINE_COLUMNS).toDF(
        "id_entrega", "sale_line", "sale_received"
    )
    deliveries = deliveries.select(*_LINE_COLUMNS).toDF(
        "id_entrega", "delivery_line", "delivery_received"
    )
    return (
        sales.withColumn("slot", time_bucket(sale_ts, bucket_seconds))
        .join(
            deliveries.withColumn("slot", explode(candidate_buckets)),
            ["id_entrega", "slot"],
        )
        .filter(sale_ts.between(delivery_ts - tolerance, delivery_ts + tolerance))
        .withColumn("sale_came_first", sale_ts < delivery_ts)
        .drop("slot")
    )


class SaleDeliveryMatch(Stream):
    """Appends each matched pair once, in the micro-batch where its second line arrives."""

    @property
    def _pairs(self) -> StoredTable:
        schema_ddl = """sale_line bigint, delivery_line bigint, id_entrega bigint,
            sale_received timestamp_ntz, delivery_received timestamp_ntz, sale_came_first boolean"""
        return self._stored("pairs", schema_ddl)

    def start(
        self,
        sales: DataFrame,
        deliveries: DataFrame,
        tolerance: timedelta = timedelta(days=30),
    ) -> StreamingQuery:
        # Periods are longer than the tolerance, so matches fall in the same or an adjacent period.
        period = floor(unix_date(col("recibido").cast("date")) / (tolerance.days + 1))
        sales = sales.select(*_LINE_COLUMNS)
        deliveries = deliveries.select(*_LINE_COLUMNS)
        sale_history = self._history("sale_lines", sales, period)
        delivery_history = self._history("delivery_lines", deliveries, period)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_name = batch_load_name(batch_id)
            new_sales = sale_history.admit(
                batch_df.filter("is_sale").select(*_LINE_COLUMNS), load_name
            )
            new_deliveries = delivery_history.admit(
                batch_df.filter("NOT is_sale").select(*_LINE_COLUMNS), load_name
            )
            candidate_periods = {
                p + offset
                for p in sale_history.ranges_of(batch_df)
                for offset in (-1, 0, 1)
            }
            candidate_deliveries = new_deliveries.union(
                delivery_history.before(load_name, candidate_periods)
            )
            prior_sale_matches = join_sales_to_deliveries(
                sale_history.before(load_name, candidate_periods),
                new_deliveries,
                tolerance,
            )
            self._pairs.append(
                join_sales_to_deliveries(
                    new_sales, candidate_deliveries, tolerance
                ).union(prior_sale_matches),
                load_name,
            )

        tagged_df = sales.withColumn("is_sale", lit(True))
        tagged_df = tagged_df.union(deliveries.withColumn("is_sale", lit(False)))
        return self._for_each_batch(tagged_df, write_batch)

    def read(self) -> DataFrame:
        return self._pairs.read()
