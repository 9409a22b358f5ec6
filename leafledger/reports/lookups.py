"""Batch lookups of yield by harvest key and tenure by worker key."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from leafledger.functions.dates import completed_years
from leafledger.functions.measures import kilos_per_hectare
from leafledger.schema import AMOUNT_TYPE
from leafledger.sources.narrowing import prune_by_keys


def harvest_yield(
    harvests: DataFrame, lots: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Return kilos per hectare for every harvest, or each distinct ``id_cosechas`` in ``keys``.

    Unknown harvests and those without a lot of positive area yield 0.00. A yield too large for
    its type is null and flagged as ``overflow``, so that one bad record does not fail the job.
    """
    harvests = _lookup_by_keys(harvests, keys, "id_cosechas")
    if keys is not None:
        lots = prune_by_keys(lots, "id_lote", harvests.select("id_lote"))
    return (
        harvests.join(lots, "id_lote", "left")
        .select("id_cosechas", kilos_per_hectare("kilos_cosechados").alias("exact"))
        .withColumn("rendimiento", col("exact").try_cast(AMOUNT_TYPE))
        .withColumn("overflow", isnotnull("exact") & isnull("rendimiento"))
        .drop("exact")
    )


def worker_tenure(
    workers: DataFrame, as_of: date, keys: DataFrame | None = None
) -> DataFrame:
    """Return completed years of service per worker, or per distinct ``id_personal`` in ``keys``.

    Tenure is null for an unknown worker or start date, and zero or negative for a start date after
    ``as_of``.
    """
    years = completed_years("fecha_inicio", lit(as_of))
    return _lookup_by_keys(workers, keys, "id_personal").select(
        "id_personal", years.alias("antiguedad")
    )


def _lookup_by_keys(df: DataFrame, keys: DataFrame | None, join_key: str) -> DataFrame:
    if keys is None:
        return df
    keys = keys.select(join_key).distinct()
    return keys.join(prune_by_keys(df, join_key, keys), join_key, "left")
