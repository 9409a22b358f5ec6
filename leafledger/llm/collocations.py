"""Collocation ranking: find phrases whose words co-occur far more often than expected by chance.

A phrase's association score is the minimum over all its two-way splits. Both sides of any split of
a frequent phrase are also frequent, so the frequent phrase table has every count the score needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    struct,
)

from leafledger.operators.joins import clear_partitioning_metadata, join_totals
from leafledger.operators.lineage import materialize
from leafledger.operators.ordering import add_row_numbers

_PHRASE_KEYS = ["lang", "phrase"]

# The products overflow 64 bits, and the quotient must not be rounded before it is floored.
_SCORE_EXPR = "CAST(a AS DECIMAL(19, 0)) * n * 1000 DIV (CAST(l AS DECIMAL(19, 0)) * r)"


def rank_collocations(
    phrases: DataFrame, max_per_language: int = 2000, subsumption_pct: int = 100
) -> DataFrame:
    """Return the top multi-word phrases per language from ``count_frequent_phrases`` output.

    A phrase occurs ``a`` times among the ``n`` words of its ``lang``. When split in two, its sides
    occur ``l`` and ``r`` times. Its ``score`` is the minimum of floor(1000 * a * n / (l * r)) over
    all splits, with ties going to the first split. A phrase is dropped if a longer phrase
    containing it has at least ``subsumption_pct`` percent of its occurrences.

    ``rank`` starts at 1 and is ordered by descending score, descending ``a``, then phrase bytes.
    Languages without qualifying phrases are omitted, and empty input gives an empty result.
    """
    phrases = phrases.select(*_PHRASE_KEYS, "occurrences", "lang_words").toDF(
        *_PHRASE_KEYS, "a", "n"
    )
    candidates = phrases.filter(col("phrase").contains(" "))
    scored = _score_weakest_split(
        _drop_subsumed_phrases(candidates, subsumption_pct), phrases
    )
    sort_keys = ["lang", desc("score"), desc("a"), "phrase"]
    numbered = add_row_numbers(materialize(scored), sort_keys, "at")
    lang_offsets = numbered.groupBy("lang").agg(F.min("at").alias("first"))
    return (
        join_totals(numbered, lang_offsets, "lang")
        .withColumn("rank", col("at") - col("first") + 1)
        .filter(col("rank") <= max_per_language)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _drop_subsumed_phrases(candidates: DataFrame, subsumption_pct: int) -> DataFrame:
    """Drop phrases with at least ``subsumption_pct`` percent of their count in one longer phrase.

    Only one-word extensions are checked, since longer extensions cannot be more frequent.
    """
    phrase, length = col("phrase"), _phrase_length()
    subphrases = array(_take_words(phrase, length - 1), _take_words(phrase, 1 - length))
    extension_counts = (
        candidates.select("lang", explode(subphrases).alias("phrase"), "a")
        .groupBy(_PHRASE_KEYS)
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = 100 * col("longer") >= subsumption_pct * col("a")
    return (
        candidates.join(extension_counts, _PHRASE_KEYS, "left")
        .filter(~coalesce(is_subsumed, lit(False)))
        .drop("longer")
    )


def _score_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    phrase, split_pos = col("phrase"), col("cut")
    splits = candidates.withColumn(
        "cut", explode(sequence(lit(1), _phrase_length() - 1))
    )
    for count_col, num_words in (("l", split_pos), ("r", split_pos - _phrase_length())):
        side_counts = phrases.select(
            "lang", phrase.alias("side"), col("a").alias(count_col)
        )
        splits = clear_partitioning_metadata(
            splits.withColumn("side", _take_words(phrase, num_words))
        )
        splits = splits.join(side_counts, ["lang", "side"])
    return (
        splits.groupBy(*_PHRASE_KEYS, "a", "n")
        .agg(
            F.min(struct(expr(_SCORE_EXPR).alias("score"), "cut", "l", "r")).alias(
                "weakest"
            )
        )
        .select(*_PHRASE_KEYS, "a", "n", "weakest.l", "weakest.r", "weakest.score")
    )


def _phrase_length() -> Column:
    return size(split("phrase", " "))


def _take_words(phrase: Column, count: Column) -> Column:
    """Return the first ``count`` words of a phrase, or the last ``-count`` if it is negative."""
    return call_function("substring_index", phrase, lit(" "), count)
