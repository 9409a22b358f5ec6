"""Publish the standard reports and incrementally update the monthly harvest report."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import LongType

from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import union_all
from leafledger.operators.lineage import materialize
from leafledger.reports import standard
from leafledger.schema import HARVESTS, LOTS, SALES, TEXT_TYPE, WORKERS, Field, Table
from leafledger.sources import Database, Source
from leafledger.sources.filesystem import FileSystem

# Maps each published report to the column summed for its control total.
REPORT_MEASURES = {
    "production_by_lot": "total_kilos_historico",
    "harvester_ranking": "kilos_totales",
    "sales_by_amount": "monto",
    "tenure_report": None,
    "monthly_harvest": "kilos_totales",
    "yearly_harvest": "kilos_anuales",
}

MONTHLY_REPORT = Table(
    "monthly_harvest_report",
    (
        Field("mes", TEXT_TYPE),
        Field("harvests_added", LongType()),
        Field("kilos_before", LongType()),
        Field("kilos_totales", LongType()),
    ),
)


def publish_reports(source: Source, location: str, as_of: date) -> DataFrame:
    """Publish each standard report to ``<location>/<report>`` as a plain Parquet directory.

    Previous versions are archived in ``<location>/_replaced``, and an interrupted run is safe to
    retry. Sorted reports keep their row order when the files are read in filename order. Returns
    each report's row count and control total, read back from the output for reconciliation.
    """
    harvests, lots, workers, sales = map(source.read, (HARVESTS, LOTS, WORKERS, SALES))
    builders = {
        "production_by_lot": lambda: standard.production_by_lot(harvests, lots),
        "harvester_ranking": lambda: standard.harvester_ranking(harvests, workers),
        "sales_by_amount": lambda: standard.list_sales(sales, "monto"),
        "tenure_report": lambda: standard.tenure_report(workers, as_of),
        "monthly_harvest": lambda: standard.monthly_harvest(harvests),
        "yearly_harvest": lambda: standard.yearly_harvest(harvests),
    }

    def publish(name: str) -> DataFrame:
        report = builders[name]()
        _replace_report(report, location, name)
        published = source.spark.read.schema(report.schema).parquet(
            f"{location}/{name}"
        )
        measure = REPORT_MEASURES[name]
        total = F.sum(measure) if measure else lit(None)
        return published.select(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            total.cast("decimal(30,2)").alias("total"),
        )

    return materialize(union_all(parallel_map(source.spark, publish, builders)))


def read_published_report(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the current report, or its latest archived version if a replacement was interrupted."""
    fs = FileSystem(spark, location)
    archive_path = f"{location}/_replaced/{name}"
    if fs.exists(f"{location}/{name}"):
        return spark.read.parquet(f"{location}/{name}")
    if versions := fs.names(archive_path):
        return spark.read.parquet(f"{archive_path}/{versions[-1]}")
    raise FileNotFoundError(f"No report {name} has been published at {location}")


def _replace_report(report: DataFrame, location: str, name: str) -> None:
    """Write to a staging directory and swap it in, so readers never see a mix of two versions."""
    fs = FileSystem(report.sparkSession, location)
    archive_path = f"{location}/_replaced/{name}"
    staging_path = f"{location}/_writing/{uuid.uuid4().hex}"
    current_path = f"{location}/{name}"
    report.write.parquet(staging_path)
    if fs.exists(current_path):
        fs.make_folder(archive_path)
        last_version = max(map(int, fs.names(archive_path)), default=0)
        fs.rename(current_path, f"{archive_path}/{last_version + 1:06d}")
    fs.rename(staging_path, current_path)


def update_monthly_report(database: Database) -> DataFrame:
    """Merge unprocessed harvest loads into the stored monthly report and return it.

    Only the new loads are read, and late-arriving data can update any month. ``harvests_added``
    and ``kilos_before`` show what the latest merge changed.
    """
    new_loads = sorted(
        set(database.loads(HARVESTS)) - set(database.loads(MONTHLY_REPORT))
    )
    if new_loads:
        existing = database.read(MONTHLY_REPORT).select(
            "mes", "kilos_totales", col("kilos_totales").alias("kilos_before")
        )
        merged = (
            union_all(
                [existing, standard.monthly_totals(database.read(HARVESTS, new_loads))]
            )
            .groupBy("mes")
            .agg(
                zeroifnull(F.sum("harvests")).alias("harvests_added"),
                F.sum("kilos_before").alias("kilos_before"),
                F.sum("kilos_totales").alias("kilos_totales"),
            )
        )
        database.replace(MONTHLY_REPORT, merged, absorbed=new_loads)
    return database.read(MONTHLY_REPORT)
