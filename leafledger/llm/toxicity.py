"""Detect toxic sentences from document-level labels using multiple-instance learning.

A logistic model estimates each sentence's probability of being toxic from its words. A document is
toxic if any sentence is, so its probability is the noisy-OR, 1 - prod(1 - p). Training uses only
document labels and infers which sentences explain them. A single insult therefore carries the same
weight in a long text as in a short one.

Only the increase of the logistic output over its baseline counts, so a sentence without
informative words has probability 0. Any long text has some low-confidence sentences, so only the
highest-scoring of those contributes. This prevents harmless sentences from accumulating into a
toxic prediction.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, log, when, xxhash64

from leafledger.defaults import SEED
from leafledger.llm.batches import (
    group_values_by_row,
    map_wide_rows,
    mark_run_starts,
    split_batches,
    slice_by_text_bytes,
)
from leafledger.llm.noisy_or import BAGS_SCHEMA, Bags, fit_weights, compute_hazards
from leafledger.llm.sentences import Sentences
from leafledger.llm.texts import text_or_empty
from leafledger.llm.word_features import FeatureTable, extract_features, hash_features
from leafledger.operators.joins import broadcast_if_small, union_all
from leafledger.operators.lineage import materialize

THRESHOLD = 0.5

# Sentences below this probability are treated as low-confidence.
UNCERTAIN_THRESHOLD = 0.1

# A candidate feature must be this many times as frequent in toxic documents as in clean ones.
_MIN_LIFT = 3
_MIN_TOXIC_COUNT = 2
# Its log-likelihood ratio must also be significant at roughly p = 0.001.
_MIN_LOG_LIKELIHOOD_RATIO = 5

_ASSESSMENT_SCHEMA = "struct<score: double, offending: array<struct<start: long, length: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that scores sentences by summing ``weights`` over word ``features``.

    The lower the ``bias``, the more evidence a single sentence needs to be classified as toxic.
    """

    features: FeatureTable
    weights: np.ndarray
    bias: float

    @classmethod
    def of_lexicon(cls, weights: dict[str, float], bias: float) -> "ToxicityModel":
        """Build a model from weights keyed by word prefix, or whole word plus a trailing space."""
        hashes = hash_features(pa.array(list(weights), pa.string()))
        features = FeatureTable.of_hashes(hashes)
        return cls(
            features,
            np.bincount(features.look_up(hashes)[1], [*weights.values()]),
            bias,
        )

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        most_per_label: int = 25_000,
        seed: int = SEED,
    ) -> "ToxicityModel":
        """Train on documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``).

        Samples at most ``most_per_label`` documents per class and reweights them to the original
        class distribution. Every feature significantly associated with toxic documents gets a
        weight. Only the feature table and the weight gradients are collected to the driver.

        Labels other than 0 and 1, and labels with no matching document, are ignored. A document
        with both labels is treated as toxic, and identical texts are deduplicated per label. If a
        class is missing, or there are too few examples for any feature to be significant, the
        model predicts nothing as toxic. Other columns are ignored.
        """
        examples_df = _sample_examples(documents_df, labels_df, most_per_label, seed)
        features = FeatureTable.of_rows(_select_features(examples_df))
        bags_df = map_wide_rows(
            examples_df, partial(_to_bags, features=features), BAGS_SCHEMA
        )
        return cls(features, *fit_weights(materialize(bags_df), len(features)))

    def score(self, documents_df: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``offending`` columns.

        ``offending`` lists every sentence that is toxic on its own, and the highest-scoring
        sentence of any toxic document, as a zero-based ``start``, a ``length`` in code points and a
        ``score``. Only ``text`` is read, without truncation, so identical texts get identical
        scores. Null texts, and texts of any length without informative words, score 0. The three
        output columns are overwritten if present, and other columns are preserved. Empty input
        produces empty output.
        """
        score = col("score.score")
        return documents_df.withColumn(
            "score", self._assessment(documents_df)
        ).withColumns(
            {
                "score": score,
                "predicted": (score >= THRESHOLD).cast("int"),
                "offending": col("score.offending"),
            }
        )

    def drop_toxic(self, documents_df: DataFrame) -> DataFrame:
        """Filter out rows that ``score`` would predict as toxic, leaving all columns unchanged."""
        return documents_df.filter(self._assessment(documents_df)["score"] < THRESHOLD)

    def _assessment(self, documents_df: DataFrame) -> Column:
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(texts[rows]) for rows in slice_by_text_bytes(texts)]
            )

        return arrow_udf(score_batch, _ASSESSMENT_SCHEMA)(text_or_empty())

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        sentences = Sentences(texts)
        word_ids, feature_ids = self.features.hits(sentences.vocabulary)
        word_weights = np.bincount(
            word_ids, self.weights[feature_ids], len(sentences.vocabulary)
        )
        hazards = compute_hazards(
            sentences.sum_words(word_weights[sentences.words]), self.bias
        )
        probs = -np.expm1(-hazards)
        confident_sum = np.add.reduceat(
            hazards * (probs >= UNCERTAIN_THRESHOLD), sentences.first_of_text
        )
        uncertain_max = np.maximum.reduceat(
            hazards * (probs < UNCERTAIN_THRESHOLD), sentences.first_of_text
        )
        scores = -np.expm1(-(confident_sum + uncertain_max))

        text_ids = sentences.text_of_sentence
        max_probs = np.maximum.reduceat(probs, sentences.first_of_text)
        thresholds = np.where(
            scores >= THRESHOLD, np.minimum(max_probs, THRESHOLD), np.inf
        )
        is_offending = probs >= thresholds[text_ids]
        starts, lengths = sentences.spans()
        spans = pa.StructArray.from_arrays(
            [starts, lengths, probs], ["start", "length", "score"]
        )
        offending = group_values_by_row(
            text_ids[is_offending], spans.filter(is_offending), len(texts)
        )
        return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def _sample_examples(
    documents_df: DataFrame, labels_df: DataFrame, max_per_label: int, seed: int
) -> DataFrame:
    """Sample ``doc_id``, ``toxic`` and ``text`` rows, with a ``weight`` to offset sampling bias."""
    labels_df = (
        labels_df.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    label_counts = dict(labels_df.groupBy("toxic").count().collect())
    weights = [max(1.0, label_counts.get(label, 0) / max_per_label) for label in (0, 1)]
    sampled_df = union_all(
        labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_per_label)
        .withColumn("weight", lit(weights[label] / min(weights)))
        for label in (0, 1)
    )
    return materialize(
        documents_df.select(col("doc_id").cast("long"), text_or_empty())
        .join(broadcast_if_small(sampled_df), "doc_id")
        .groupBy("toxic", "weight", "text")
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _select_features(examples_df: DataFrame) -> DataFrame:
    """Select features overrepresented in toxic documents by a log-likelihood ratio (LLR) test."""
    agg_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts_df = map_wide_rows(
        examples_df, _count_words, "word string, toxic long, clean long"
    )
    word_counts_df = materialize(word_counts_df.groupBy("word").agg(*agg_exprs))
    total_toxic, total_clean = (
        total or 0 for total in word_counts_df.agg(*agg_exprs).first()
    )
    toxic, clean = col("toxic"), col("clean")

    def llr_term(count: Column, total: int) -> Column:
        expected = (toxic + clean) * total / max(1, total_toxic + total_clean)
        return when(count > 0, count * log(count / expected)).otherwise(0.0)

    return (
        word_counts_df.mapInArrow(_to_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(*agg_exprs)
        .filter(toxic >= _MIN_TOXIC_COUNT)
        .filter(toxic * float(total_clean) >= clean * float(total_toxic * _MIN_LIFT))
        .filter(
            llr_term(toxic, total_toxic) + llr_term(clean, total_clean)
            >= _MIN_LOG_LIKELIHOOD_RATIO
        )
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's toxic and clean document frequencies for each batch."""
    for batch in split_batches(batches, "text"):
        sentences = Sentences(batch["text"])
        text_ids = sentences.text_of_sentence[sentences.sentence_of_word]
        pairs = np.sort(sentences.words * len(batch) + text_ids)
        word_ids, text_ids = np.divmod(pairs[mark_run_starts(pairs)], len(batch))
        is_toxic = batch["toxic"].to_numpy()[text_ids] == 1
        toxic, clean = (
            np.bincount(word_ids[mask], minlength=len(sentences.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"word": sentences.vocabulary, "toxic": toxic, "clean": clean}
        )


def _to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_ids, hashes = extract_features(batch["word"])
        yield batch.drop_columns("word").take(word_ids).add_column(
            0, "feature", pa.array(hashes)
        )


def _to_bags(
    batches: Iterator[pa.RecordBatch], features: FeatureTable
) -> Iterator[pa.RecordBatch]:
    """Yield one ``Bags`` row for each batch of examples that contains a known feature."""
    for batch in split_batches(batches, "text"):
        sentences = Sentences(batch["text"])
        word_ids, feature_ids = features.hits(sentences.vocabulary)
        order = np.argsort(word_ids, kind="stable")
        word_features = group_values_by_row(
            word_ids[order], feature_ids[order], len(sentences.vocabulary)
        )
        hits = word_features.take(sentences.words)
        sentence_ids = sentences.sentence_of_word[
            pc.list_parent_indices(hits).to_numpy()
        ]
        is_new_sentence = mark_run_starts(sentence_ids)
        bags = Bags(
            feature=hits.flatten().to_numpy(),
            sentence=np.cumsum(is_new_sentence) - 1,
            document=sentences.text_of_sentence[sentence_ids[is_new_sentence]],
            toxic=batch["toxic"].to_numpy() == 1,
            importance=batch["weight"].to_numpy(),
        )
        if len(bags.feature):
            yield pa.record_batch(
                {name: [values] for name, values in bags._asdict().items()}
            )
