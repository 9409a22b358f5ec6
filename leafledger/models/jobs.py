"""Jobs that fit the models on a folder of tables and score them on held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leafledger.defaults import AS_OF, SEED
from leafledger.models import buyers, harvest_effects, prices, task_effects, trends
from leafledger.schema import DELIVERIES, HARVESTS, LOTS, SALES, TASKS, TRIAL_HARVESTS
from leafledger.sources import Folder, read_tables


def adjusted_harvester_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each worker's skill, controlling for lot and seasonal effects."""
    return harvest_effects.adjusted_harvester_ranking(
        Folder(spark, folder).read(HARVESTS)
    )


def harvest_kilos_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted and actual kilos for harvests since the start of last year."""
    since = date(as_of.year - 1, 1, 1)
    return harvest_effects.predict_kilos(Folder(spark, folder).read(HARVESTS), since)


def monthly_harvest_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest last year's monthly harvest forecast per location against the actuals."""
    tables = read_tables(spark, folder, HARVESTS, LOTS)
    return trends.monthly_harvest_forecast(*tables, as_of.year - 1)


def lot_yield_trend(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Fit each lot's yield trend over completed years and project it to the current year."""
    return trends.lot_yield_trend(
        *read_tables(spark, folder, HARVESTS, LOTS), as_of.year
    )


def sale_amount_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing sale amounts, and estimate held-out amounts for validation."""
    return prices.impute_sale_amounts(*read_tables(spark, folder, SALES, DELIVERIES))


def customer_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF, seed: int = SEED
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    return buyers.customer_segments(Folder(spark, folder).read(SALES), as_of, seed)


def customer_churn_model(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return predicted and actual customer churn for last year."""
    return buyers.customer_churn(Folder(spark, folder).read(SALES), as_of.year - 2)


def task_effect_on_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the change in yield after each type of field task."""
    return task_effects.task_effect_on_yield(
        *read_tables(spark, folder, TASKS, HARVESTS, LOTS)
    )


def trial_task_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the change in yield after each type of field task, using field trial weights."""
    tables = read_tables(spark, folder, TASKS, TRIAL_HARVESTS, LOTS)
    return task_effects.task_effect_on_yield(*tables)
