"""Job entry points that run each analysis on a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leafledger.analytics import (
    customers,
    harvests,
    lots,
    networks,
    sketches,
    supply_chain,
    workforce,
)
from leafledger.defaults import AS_OF
from leafledger.schema import (
    CUSTOMERS,
    DELIVERIES,
    HARVESTS,
    LOTS,
    SALES,
    TASKS,
    WORKERS,
)
from leafledger.sources import Folder, read_tables

_SUPPLY_CHAIN_TABLES = (HARVESTS, DELIVERIES, SALES)


def sale_traceability(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each sale to its customer, delivery, harvest, lot and worker."""
    tables = read_tables(
        spark, folder, SALES, DELIVERIES, HARVESTS, LOTS, WORKERS, CUSTOMERS
    )
    return supply_chain.sale_traceability(*tables)


def harvest_delivery_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each harvest with its deliveries and sales."""
    return supply_chain.harvest_delivery_balance(
        *read_tables(spark, folder, *_SUPPLY_CHAIN_TABLES)
    )


def transport_loss_by_lot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weight lost between harvest and delivery, per lot and year."""
    return supply_chain.transport_loss_by_lot(
        *read_tables(spark, folder, HARVESTS, DELIVERIES)
    )


def unsold_delivery_ageing(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate unsold deliveries by lot and age band."""
    return supply_chain.unsold_delivery_ageing(
        *read_tables(spark, folder, *_SUPPLY_CHAIN_TABLES), as_of
    )


def monthly_price_per_kilo(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price per delivered kilo and its month-over-month change."""
    return supply_chain.monthly_price_per_kilo(
        *read_tables(spark, folder, DELIVERIES, SALES)
    )


def yield_fact_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate kilos sold and revenue by lot, customer, worker and year."""
    return supply_chain.yield_fact_by_dimensions(
        *read_tables(spark, folder, *_SUPPLY_CHAIN_TABLES)
    )


def lot_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lot's daily balance of harvested but undelivered kilos."""
    return supply_chain.lot_stock_balance(
        *read_tables(spark, folder, HARVESTS, DELIVERIES)
    )


def lead_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days from harvest to delivery and sale, per harvest month."""
    return supply_chain.lead_times(*read_tables(spark, folder, *_SUPPLY_CHAIN_TABLES))


def vip_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers with at least one above-average sale."""
    return customers.get_vip_customers(*read_tables(spark, folder, SALES, CUSTOMERS))


def customer_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify customers as A, B or C by cumulative revenue share."""
    return customers.classify_customers_abc(
        *read_tables(spark, folder, SALES, CUSTOMERS)
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute customer retention by first purchase month."""
    return customers.build_customer_cohorts(Folder(spark, folder).read(SALES))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by year and payment method."""
    return customers.payment_method_mix(Folder(spark, folder).read(SALES))


def customer_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers with near-duplicate names and total their sales."""
    return customers.merge_duplicate_customers(
        *read_tables(spark, folder, SALES, CUSTOMERS)
    )


def lot_yield_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each lot's annual yield and its year-over-year change."""
    return lots.lot_yield_by_year(*read_tables(spark, folder, HARVESTS, LOTS))


def top_lots_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three lots by yield per location and year."""
    return lots.top_lots_per_location(*read_tables(spark, folder, HARVESTS, LOTS))


def production_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up production by province, town and year, with subtotals."""
    return lots.production_rollup(*read_tables(spark, folder, HARVESTS, LOTS))


def lot_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled monthly time series for each lot."""
    return lots.lot_monthly_trend(Folder(spark, folder).read(HARVESTS))


def seasonal_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each lot's harvested kilos by month of the year."""
    return lots.seasonal_profile(Folder(spark, folder).read(HARVESTS))


def harvest_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each lot's harvest campaigns and the gaps between them."""
    return harvests.harvest_campaigns(Folder(spark, folder).read(HARVESTS))


def tasks_before_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the field tasks that preceded each harvest."""
    return harvests.tasks_before_harvest(*read_tables(spark, folder, HARVESTS, TASKS))


def harvest_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find harvest weights that are outliers for their lot and season."""
    return harvests.harvest_outliers(Folder(spark, folder).read(HARVESTS))


def top_harvesters_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten harvesters per year, including ties."""
    return workforce.top_harvesters_per_year(
        *read_tables(spark, folder, HARVESTS, WORKERS)
    )


def worker_monthly_workload(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each worker's monthly workload."""
    tables = read_tables(spark, folder, HARVESTS, TASKS, WORKERS)
    return workforce.worker_monthly_workload(*tables, as_of)


def productivity_by_tenure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute kilos per harvest by role and years of service."""
    return workforce.productivity_by_tenure(
        *read_tables(spark, folder, HARVESTS, WORKERS)
    )


def idle_entities(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Find lots, workers and customers with no activity in the last year."""
    tables = read_tables(
        spark, folder, LOTS, WORKERS, CUSTOMERS, HARVESTS, TASKS, SALES
    )
    return workforce.find_inactive_entities(*tables, as_of)


def work_crews(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected groups of workers who have harvested together."""
    return networks.find_work_crews(Folder(spark, folder).read(HARVESTS))


def lot_exposure_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Find lots connected to a fumigated lot through shared workers, per month."""
    return networks.trace_lot_exposure(*read_tables(spark, folder, HARVESTS, TASKS))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of sale amounts per year."""
    return sketches.estimate_amount_quantiles(Folder(spark, folder).read(SALES))


def approx_customers_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct customers per lot location."""
    tables = read_tables(spark, folder, SALES, DELIVERIES, HARVESTS, LOTS)
    return sketches.estimate_customers_by_location(*tables)


def approx_heavy_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Find each year's most frequent customers, with estimated sale counts."""
    return sketches.find_frequent_customers(Folder(spark, folder).read(SALES))
