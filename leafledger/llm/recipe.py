"""Spark defaults, input tables, folds and source weights shared by the jobs and corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from leafledger.defaults import SEED
from leafledger.llm.mixing import cycle_weights, plan_mix
from leafledger.llm.toxicity import ToxicityModel

# Each task holds several copies of an Arrow batch off-heap. With text data, Spark's default batch
# size of 64 MB causes executors to exceed their typical memory overhead.
SPARK_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_FOLDS = 5

_SOURCE_WEIGHTS = (5, 2, 1)
_WORD_BUDGET = 1.5
_MAX_COPIES = 2


def configure_session(spark: SparkSession) -> None:
    """Apply ``SPARK_DEFAULTS`` to the session without overriding values that are already set."""
    for key, value in SPARK_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session and read a job's input table from Parquet."""
    configure_session(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS == 0


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return ToxicityModel.fit(documents, labels.filter(~is_held_out()))


def plan_source_mix(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Plan a mix with a budget of 150% of the total word count.

    Source weights cycle through 5, 2, 1, and each document is sampled at most twice.
    """
    weights = cycle_weights(documents, _SOURCE_WEIGHTS)
    return plan_mix(documents, weights, _WORD_BUDGET, _MAX_COPIES, seed)
