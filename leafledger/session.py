"""Spark configuration: defaults for the CLI session and temporary overrides for any session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Jobs rely on adaptive query execution to size shuffles and handle skewed join keys. Cluster
# size, memory, shuffle partitions and spark.checkpoint.dir are left to spark-submit.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("leafledger").config(map=SETTINGS)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
