"""Report jobs that run against a folder of tables."""

import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leafledger.defaults import AS_OF
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.joins import union_all
from leafledger.reports import lookups, sql_interface, standard
from leafledger.schema import (
    CUSTOMERS,
    DELIVERY_QUEUE,
    HARVESTS,
    LOTS,
    SALES,
    TASK_QUEUE,
    WORKERS,
)
from leafledger.sources import Folder, read_tables
from leafledger.sources.catalog import register_folder

# Temporary names are shared across threads, so lock from registration until a query resolves them.
_SESSION_CATALOG_LOCK = threading.Lock()


def production_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Return all-time harvested kilos per lot."""
    return standard.production_by_lot(*read_tables(spark, folder, HARVESTS, LOTS))


def harvest_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return harvests with their lot and worker names."""
    return standard.harvest_detail(*read_tables(spark, folder, HARVESTS, LOTS, WORKERS))


def above_average_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales above the mean amount."""
    return standard.above_average_sales(Folder(spark, folder).read(SALES))


def harvester_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank workers by harvested kilos, descending."""
    return standard.harvester_ranking(*read_tables(spark, folder, HARVESTS, WORKERS))


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the purchase count and total spend per customer."""
    return standard.customer_sales_summary(
        *read_tables(spark, folder, SALES, CUSTOMERS)
    )


def monthly_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Return harvested kilos per month."""
    return standard.monthly_harvest(Folder(spark, folder).read(HARVESTS))


def yearly_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Return harvested kilos per year."""
    return standard.yearly_harvest(Folder(spark, folder).read(HARVESTS))


def tenure_report(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each worker's name and years of service."""
    return standard.tenure_report(Folder(spark, folder).read(WORKERS), as_of)


def harvest_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Return kilos per hectare for every harvest."""
    return lookups.harvest_yield(*read_tables(spark, folder, HARVESTS, LOTS))


def worker_tenure(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return years of service for the worker keys referenced by queued tasks."""
    workers, queued_tasks = read_tables(spark, folder, WORKERS, TASK_QUEUE)
    return lookups.worker_tenure(workers, as_of, keys=queued_tasks)


def sales_by_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales sorted by amount, descending."""
    return standard.list_sales(Folder(spark, folder).read(SALES), "monto")


def sales_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales sorted by date, descending."""
    return standard.list_sales(Folder(spark, folder).read(SALES), "fecha")


def sales_unsorted(spark: SparkSession, folder: str) -> DataFrame:
    """Return all sales unsorted, as the listing does for an unrecognized sort argument."""
    return standard.list_sales(Folder(spark, folder).read(SALES), "otro")


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the standard temporary views over the folder and return their control totals."""
    namespace = register_folder(
        Folder(spark, folder), LOTS, WORKERS, CUSTOMERS, HARVESTS, SALES
    )
    with _SESSION_CATALOG_LOCK:
        sql_interface.create_views(spark, namespace, temporary=True)
        return sql_interface.view_totals(spark)


def sql_functions(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Register the temporary SQL functions and call them for the queued deliveries."""
    source = Folder(spark, folder)
    namespace = register_folder(source, LOTS, WORKERS, HARVESTS)
    with _SESSION_CATALOG_LOCK:
        sql_interface.create_functions(spark, namespace, as_of, temporary=True)
        return sql_interface.yield_and_tenure(source.read(DELIVERY_QUEUE), namespace)


def sql_sales_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Register the SQL sales listing in the session and call it with each kind of sort argument."""
    namespace = register_folder(Folder(spark, folder), SALES)
    with _SESSION_CATALOG_LOCK:
        sql_interface.create_sales_listing(spark, namespace)
        calls = [
            (sql_interface.call_sales_listing(spark, sort_by), sort_by)
            for sort_by in ("monto", "FECHA", "otro", None)
        ]
    return union_all(
        parallel_map(spark, lambda call: sql_interface.with_positions(*call), calls)
    )
