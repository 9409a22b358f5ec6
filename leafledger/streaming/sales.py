"""Sales streams: audit logging, customer totals and high-value sale alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp
from pyspark.sql.streaming import StreamingQuery

from leafledger.functions.parsing import parse
from leafledger.integrity.audit_log import build_audit_columns
from leafledger.reports.standard import customer_totals, mean_sale
from leafledger.schema import AMOUNT_TYPE, AUDIT_LOG
from leafledger.sources.stored import StoredTable
from leafledger.streaming.runner import Stream, batch_load_name
from leafledger.streaming.upserts import UpsertingStream, sum_columns


class SalesAudit(Stream):
    """Writes one audit record per incoming sale, timestamped with the processing time."""

    def start(self, sales: DataFrame, user: str) -> StreamingQuery:
        audit_df = sales.select(*build_audit_columns(lit(user), localtimestamp()))
        return self._start(
            audit_df.writeStream.format("parquet").option("path", self.path("log"))
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_LOG.schema[1:]).parquet(self.path("log"))


class CustomerSummary(UpsertingStream):
    """Totals purchases and spend per customer.

    Includes the stored sales and the queued sale lines whose amount is valid or null.
    """

    columns = """id_cliente bigint, new_sales bigint, total_compras bigint,
        total_invertido decimal(20,2)"""
    key = ("id_cliente",)

    def start(
        self, sale_lines: DataFrame, sales: DataFrame, customers: DataFrame
    ) -> StreamingQuery:
        customer_ids = customers.select("id_cliente")

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_lines = self._history("lines", batch_df).admit(
                batch_df, batch_load_name(batch_id)
            )
            batch_totals = customer_totals(new_lines).join(customer_ids, "id_cliente")
            agg_exprs = sum_columns("new_sales", "total_compras", "total_invertido")
            batch_totals = batch_totals.withColumn("new_sales", col("total_compras"))
            self._upsert(self._added_to_stored(batch_totals, *agg_exprs), batch_id)

        initial_totals = customer_totals(sales).join(customer_ids, "id_cliente")
        self._start_from(initial_totals.withColumn("new_sales", lit(0)))
        valid_df = (
            sale_lines.withColumn("amount", parse(col("monto"), AMOUNT_TYPE))
            .filter("monto IS NULL OR amount IS NOT NULL")
            .selectExpr("id_fila", "id_cliente", "amount AS monto")
        )
        return self._for_each_batch(valid_df, write_batch)


class VipAlerts(Stream):
    """Alerts on each queued sale above the mean stored sale amount as of the first run."""

    @property
    def _alerts(self) -> StoredTable:
        schema_ddl = """id_fila bigint, recibido timestamp_ntz, id_cliente bigint, nombre string,
            monto decimal(10,2), threshold decimal(14,6)"""
        return self._stored("alerts", schema_ddl)

    def start(
        self, sale_lines: DataFrame, sales: DataFrame, customers: DataFrame
    ) -> StreamingQuery:
        (threshold,) = self._kept_from_first_start(
            "threshold", mean_sale(sales)
        ).first()

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            load_name = batch_load_name(batch_id)
            new_lines = self._history("lines", batch_df).admit(batch_df, load_name)
            self._alerts.append(
                new_lines.join(customers, "id_cliente", "left"), load_name
            )

        parsed_df = sale_lines.select(
            "id_fila",
            "recibido",
            "id_cliente",
            parse(col("monto"), AMOUNT_TYPE).alias("monto"),
            lit(threshold).cast("decimal(14,6)").alias("threshold"),
        )
        return self._for_each_batch(parsed_df.filter("monto > threshold"), write_batch)

    def read(self) -> DataFrame:
        return self._alerts.read()
