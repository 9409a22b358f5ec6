import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafledger.llm import frequent_phrases
from leafledger.llm.collocations import rank_collocations
from leafledger.llm.frequent_phrases import count_frequent_phrases
from leafledger.llm.misra_gries import MisraGriesSummary, required_capacity, merge
from tests.llm.corpus import random_words, table, with_conflicting_columns
from tests.support import collect_sorted_rows

PHRASES_SCHEMA = "lang string, phrase string, occurrences long, lang_words long"


def make_texts_df(spark, rows):
    return table(spark, "lang string, text string", rows)


def reference_counts(rows, max_words=5):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            for length in range(max_words + 1):
                starts = range(len(words) - max(length, 1) + 1)
                counts.update(
                    (lang or "und", words[start : start + length]) for start in starts
                )
    return counts


def reference_collocations(rows, min_count, per_language, percent):
    counts, scored = reference_counts(rows), []
    frequent = {
        key: freq
        for key, freq in counts.items()
        if freq >= min_count and len(key[1]) > 1
    }
    for (lang, words), freq in frequent.items():
        phrase, total_words = " ".join(words), counts[lang, ()]
        containing_phrase_counts = [
            count
            for (other_lang, other_words), count in frequent.items()
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        ]
        if all(100 * count < percent * freq for count in containing_phrase_counts):
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            left, right = min(
                split_counts,
                key=lambda split: 1000 * freq * total_words // (split[0] * split[1]),
            )
            scored.append(
                (
                    lang,
                    phrase,
                    freq,
                    left,
                    right,
                    total_words,
                    1000 * freq * total_words // (left * right),
                )
            )
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        scored, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= per_language)
    return ranked


def make_skewed_corpus():
    """Build a small-vocabulary corpus with fixed phrases. One bigram is a third of all words."""
    rng = random.Random(1)
    vocabulary = [
        *random_words(12, seed=1),
        "É",
        "é",
        "😀",
        "�",
        "a b",
        "New  York\tCity",
    ]
    vocabulary += ["ha ha"] * 6 + [".", "x,y", "\r", "\v"]
    return [
        (
            rng.choice(["en", "en", "de", "und", None]),
            " ".join(rng.choices(vocabulary, k=size)),
        )
        for size in range(150)
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), min_size=1), st.integers(1, 40)
)
def test_merged_summaries_retain_all_frequent_keys_within_capacity(streams, threshold):
    counts = Counter(key for stream in streams for key in stream)
    capacity = required_capacity(counts.total(), threshold)
    raw_summaries = [
        MisraGriesSummary(np.array(stream, int), np.ones(len(stream), int))
        for stream in streams
    ]
    partial_summaries = [merge([summary], capacity) for summary in raw_summaries]
    for summary in merge(partial_summaries, capacity), reduce(
        lambda *pair: merge(pair, capacity), partial_summaries
    ):
        counters = dict(zip(summary.keys, summary.counts))
        assert len(counters) <= capacity
        assert all(
            0 <= n - counters.get(key, 0) <= summary.lost for key, n in counts.items()
        )
        frequent_keys = {key for key in counts if counts[key] >= threshold}
        assert frequent_keys <= set(summary.may_reach(threshold))


def test_summary_prunes_rare_keys_and_raises_on_insufficient_capacity():
    keys = np.append(np.arange(90_000), np.arange(10_000) % 50)
    np.random.default_rng(1).shuffle(keys)
    partial_summaries = [
        MisraGriesSummary(chunk, np.ones_like(chunk)) for chunk in np.split(keys, 20)
    ]
    summary = reduce(
        lambda *pair: merge(pair, required_capacity(len(keys), 100)), partial_summaries
    )
    assert summary.may_reach(100).tolist() == list(range(50))
    with pytest.raises(ValueError):
        merge(partial_summaries, capacity=10).may_reach(100)


@pytest.mark.parametrize(
    ("min_count", "chunk_bytes"), [(1, 1 << 20), (7, 900), (300, 1 << 20)]
)
def test_counts_match_reference_regardless_of_partitioning(
    spark, monkeypatch, min_count, chunk_bytes
):
    monkeypatch.setattr(frequent_phrases, "_CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(frequent_phrases, "_PARTITION_BYTES", 2 * chunk_bytes)
    counts = reference_counts(make_skewed_corpus())
    assert collect_sorted_rows(
        count_frequent_phrases(make_texts_df(spark, make_skewed_corpus()), min_count)
    ) == sorted(
        (lang, " ".join(words), count, counts[lang, ()])
        for (lang, words), count in counts.items()
        if words and count >= min_count
    )


def test_phrases_with_hash_collisions_are_counted_separately(spark):
    # This many phrases collide on thousands of keys, whose combined counts reach the threshold.
    rows = [("en", " ".join(map(str, range(300_000)))), ("en", "7 8")]
    result_df = count_frequent_phrases(make_texts_df(spark, rows), min_count=2)
    assert collect_sorted_rows(result_df) == [
        ("en", phrase, 2, 300_002) for phrase in ("7", "7 8", "8")
    ]


@pytest.mark.parametrize(("per_language", "percent"), [(2000, 100), (25, 60)])
def test_collocations_match_reference(spark, per_language, percent):
    phrases = with_conflicting_columns(
        count_frequent_phrases(make_texts_df(spark, make_skewed_corpus()), 5),
        "a",
        "score",
        "at",
    )
    result_df = rank_collocations(phrases, per_language, percent)
    assert collect_sorted_rows(result_df) == reference_collocations(
        make_skewed_corpus(), 5, per_language, percent
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total_words, freq = 10**15 + 1, 10**13
    counts = {
        "x": 3 * freq,
        "y": freq,
        "z": 3 * freq + 1,
        "x y": freq,
        "y z": freq,
        "x y z": freq,
    }
    phrases = table(
        spark, PHRASES_SCHEMA, [("en", *entry, total_words) for entry in counts.items()]
    )
    assert collect_sorted_rows(rank_collocations(phrases)) == [
        ("en", 1, "x y z", freq, 3 * freq, freq, total_words, 33_333)
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        (None, None),
        ("en", ""),
        ("en", " ?! "),
        *[(None, "A b")] * 2,
        ("", "la " * 400_000),
    ]
    texts = with_conflicting_columns(
        make_texts_df(spark, texts), "phrase", "chunk", "bytes"
    )
    assert collect_sorted_rows(
        count_frequent_phrases(texts, min_count=2, max_words=2)
    ) == [
        ("", "la", 400_000, 400_000),
        ("", "la la", 399_999, 400_000),
        *[("und", phrase, 2, 4) for phrase in ("a", "a b", "b")],
    ]
    assert (
        rank_collocations(count_frequent_phrases(make_texts_df(spark, []))).collect()
        == []
    )
