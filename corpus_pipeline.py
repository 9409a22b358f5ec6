"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result
is materialized to Parquet, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from leafledger.llm import recipe
from leafledger.llm.mixing import apply_mix_plan
from leafledger.llm.near_duplicates import drop_near_duplicates
from leafledger.llm.packing import pack_documents
from leafledger.operators.lineage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a toxic sentence, using a model trained on the ``labels`` table."""
    return recipe.train_toxicity_model(
        docs, recipe.read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    recipe.configure_session(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to meet its source's target, keeping its id."""
    return apply_mix_plan(docs, recipe.plan_source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents and return each chunk's token ids, checksum, sequence and offset."""
    recipe.configure_session(spark)
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Texts are never truncated. Null and blank texts pass both filters but are excluded from the
    mix. Duplicate rows count once, a null source is treated as its own source, and extra columns
    pass through unchanged until packing. Both thresholds are inclusive: a score of 0.5 is toxic,
    and texts with 80% similarity are near-duplicates. The lowest id in each cluster is kept.
    Empty input produces empty output.
    """
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
