"""Streaming jobs that process all available files in a folder and then stop.

When rerun with the same ``location``, a job reads only the files added since its last run.
"""

from pyspark.sql import DataFrame, SparkSession

from leafledger.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    LOTS,
    SALE_QUEUE,
    SALES,
)
from leafledger.sources import Folder
from leafledger.streaming.harvests import (
    HarvestValidator,
    MonthlyHarvest,
    ProductionByLot,
)
from leafledger.streaming.matching import SaleDeliveryMatch
from leafledger.streaming.sales import CustomerSummary, SalesAudit, VipAlerts
from leafledger.streaming.sessions import AuditSessions


def stream_sales_audit(
    spark: SparkSession, folder: str, location: str | None = None, user: str = "driver"
) -> DataFrame:
    """Write an audit record for each incoming sale, attributed to ``user``."""
    stream = SalesAudit(spark, location)
    stream.start(Folder(spark, folder).stream(SALES), user).awaitTermination()
    return stream.read()


def stream_harvest_gate(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Stage or quarantine each incoming harvest line and return all validation results."""
    source = Folder(spark, folder)
    stream = HarvestValidator(spark, location)
    stream.start(source.stream(HARVEST_QUEUE), parents=source).awaitTermination()
    return stream.read().select(
        "id_fila", "verdict", *(field.name for field in HARVESTS.values)
    )


def stream_monthly_harvest(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update the stored monthly totals with incoming harvests."""
    stream = MonthlyHarvest(spark, location)
    stream.start(Folder(spark, folder).stream(HARVESTS)).awaitTermination()
    return stream.read()


def stream_production_by_lot(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update the stored totals and yields per lot with incoming harvests."""
    source = Folder(spark, folder)
    stream = ProductionByLot(spark, location)
    stream.start(source.stream(HARVESTS), source.read(LOTS)).awaitTermination()
    return stream.read()


def stream_customer_summary(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update the stored totals per customer with incoming sale lines."""
    source = Folder(spark, folder)
    stream = CustomerSummary(spark, location)
    query = stream.start(
        source.stream(SALE_QUEUE), source.read(SALES), source.read(CUSTOMERS)
    )
    query.awaitTermination()
    return stream.read()


def stream_vip_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming sale line that exceeds the mean stored sale amount."""
    source = Folder(spark, folder)
    stream = VipAlerts(spark, location)
    query = stream.start(
        source.stream(SALE_QUEUE), source.read(SALES), source.read(CUSTOMERS)
    )
    query.awaitTermination()
    return stream.read()


def stream_sale_delivery_match(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Match incoming sale and delivery lines received within 30 days of each other."""
    source = Folder(spark, folder)
    stream = SaleDeliveryMatch(spark, location)
    stream.start(
        source.stream(SALE_QUEUE), source.stream(DELIVERY_QUEUE)
    ).awaitTermination()
    return stream.read()


def stream_audit_sessions(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Sessionize incoming audit log records by user."""
    stream = AuditSessions(spark, location)
    stream.start(Folder(spark, folder).stream(AUDIT_LOG)).awaitTermination()
    return stream.read()
