"""Helpers for building small DataFrames of synthetic texts and vectors."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words)]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a three-partition DataFrame with the given schema, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string, source string", rows)


def make_embeddings_df(
    spark: SparkSession, rows: list[tuple], element_type: str = "float"
) -> DataFrame:
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "page_id long, url string, html string", rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("extra") for name in (*names, "count", "a.b")})
