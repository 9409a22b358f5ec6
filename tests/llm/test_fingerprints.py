import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from leafledger.llm.fingerprints import (
    WeightedMinHasher,
    add_fingerprints,
    fingerprint_similarity,
)
from leafledger.llm.hashing import hash_strings
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def generalised_jaccard(left, right):
    left, right = Counter(left), Counter(right)
    return (left & right).total() / (left | right).total()


def fingerprint_samples(hasher, *weighted_sets):
    set_indices = np.repeat(
        np.arange(len(weighted_sets)), [len(weights) for weights in weighted_sets]
    )
    term_hashes = hash_strings(
        pa.array([term for weights in weighted_sets for term in weights])
    )
    weights = np.array(
        [weight for weights in weighted_sets for weight in weights.values()]
    )
    fingerprints = hasher.sample(set_indices, term_hashes, weights, len(weighted_sets))
    return [
        np.frombuffer(fingerprint, "u2") for fingerprint in fingerprints.to_pylist()
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({"a": 1}, {"a": 4}),
        ({"a": 1, "b": 1}, {"b": 1, "c": 1}),
        ({"a": 9, "b": 1}, {"a": 1, "b": 9}),
        ({"a": 0.001, "b": 0.02}, {"a": 0.004, "b": 0.01, "c": 0.003}),
        ({"a": 1e9, "b": 3}, {"a": 9e8, "c": 1e8}),
        ({str(n): n for n in range(1, 200)}, {str(n): 200 - n for n in range(1, 200)}),
        ({"a": 1}, {"b": 1}),
    ],
)
def test_collision_rate_matches_generalised_jaccard_similarity(one, other):
    hasher = WeightedMinHasher(samples=4000)
    expected = generalised_jaccard(one, other)
    standard_error = math.sqrt(expected * (1 - expected) / hasher.samples)
    collision_rate = np.equal(*fingerprint_samples(hasher, one, other)).mean()
    assert collision_rate == pytest.approx(expected, abs=3.5 * standard_error + 0.001)


def test_sampling_is_consistent():
    """Each sample of the union (per-term maximum weight) matches that of one of the two sets."""
    rng = random.Random(1)
    left, right = (Counter(rng.choices("abcdefghijkl", k=40)) for _ in range(2))
    left_samples, right_samples, union_samples = fingerprint_samples(
        WeightedMinHasher(samples=1000), left, right, left | right
    )
    assert ((union_samples == left_samples) | (union_samples == right_samples)).all()


def test_text_similarity_approximates_jaccard_of_word_counts(spark):
    rng = random.Random(2)
    vocabulary = random_words(60, seed=2)
    pairs = []
    for num_changed in range(0, 300, 5):
        words = rng.choices(vocabulary, k=300)
        pairs.append(
            (
                " ".join(words),
                " ".join(words[num_changed:] + vocabulary[:3] * (num_changed // 3)),
            )
        )
    fingerprints = WeightedMinHasher().of_texts("one", "other")
    df = table(spark, "one string, other string", pairs).withColumn(
        "both", fingerprints
    )
    results = df.select(
        "one", "other", fingerprint_similarity(col("both")[0], col("both")[1])
    ).collect()
    errors = [
        similarity - generalised_jaccard(left.split(), right.split())
        for left, right, similarity in results
    ]
    assert abs(np.mean(errors)) < 0.04 and np.abs(errors).max() < 0.15


def test_fingerprint_depends_only_on_words_and_hasher(spark):
    df = make_documents_df(
        spark, [(doc_id, random_text(20 + doc_id, doc_id % 7)) for doc_id in range(60)]
    )
    result_df = add_fingerprints(df.coalesce(1))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        add_fingerprints(df.repartition(7))
    )
    assert collect_sorted_rows(result_df) != collect_sorted_rows(
        add_fingerprints(df, WeightedMinHasher(seed=1))
    )
    assert "Exchange" not in get_physical_plan(
        add_fingerprints(spark.range(9).toDF("text"))
    )


def test_explicit_weights_can_replace_word_counts(spark):
    edge_case_weights = {
        "b": 1.0,
        "a": 2.0,
        "c": 0.0,
        "d": -1.0,
        "e": None,
        "f": math.nan,
        "g": math.inf,
    }
    documents = [(1, "a b a", edge_case_weights), (2, "", {}), (3, None, None)]
    documents = table(
        spark, "doc_id long, text string, weights map<string, double>", documents
    )
    result_df = add_fingerprints(documents).select(
        "fingerprint", WeightedMinHasher().of_weights("weights")
    )
    assert [text_fp == weights_fp for text_fp, weights_fp in result_df.collect()] == [
        True
    ] * 3


def test_handles_edge_case_rows(spark):
    long_text = random_text(300_000, 1)
    documents = [
        (None, "Él 😀 dijo"),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "dijo 😀 él\n")] * 2,
    ]
    documents = make_documents_df(
        spark,
        [
            *documents,
            (5, long_text),
            (6, f"{long_text} {random_text(300_000, 2).upper()}x"),
        ],
    )
    result_df = add_fingerprints(with_conflicting_columns(documents, "fingerprint"))
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted_rows(result_df, "doc_id", "fingerprint")
    ]
    (
        unicode_fp,
        null_fp,
        empty_fp,
        blank_fp,
        reordered_fp,
        duplicate_fp,
        long_fp,
        extended_fp,
    ) = fingerprints
    assert (
        null_fp == empty_fp == blank_fp == bytes(256)
        and unicode_fp == reordered_fp == duplicate_fp
    )

    pairs = [
        (blank_fp, blank_fp),
        (blank_fp, unicode_fp),
        (None, unicode_fp),
        (unicode_fp, None),
        (long_fp, extended_fp),
    ]
    pairs = [
        [lit(fingerprint).cast("binary") for fingerprint in pair] for pair in pairs
    ]
    similarities = spark.range(1).select(
        *(fingerprint_similarity(*pair) for pair in pairs)
    )
    assert tuple(similarities.first()) == (
        1.0,
        0.0,
        None,
        None,
        pytest.approx(0.5, abs=0.15),
    )
    assert add_fingerprints(make_documents_df(spark, [])).collect() == []
