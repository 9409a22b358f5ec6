import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from leafledger.llm import near_duplicates
from leafledger.llm.minhash import build_shingle_sets, compute_signatures
from leafledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def shingles(text, width):
    words = tuple(text.encode().lower().split())
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {words[start : start + width] for start in starts}


def brute_force_deduplicate(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts():
    """Return edited copies of three texts, a long chain of overlapping texts, and unrelated texts."""
    rng = random.Random(1)
    texts = [random_text(60, seed) for seed in range(100, 130)]
    for seed in (1, 1, 2, 3) * 40:
        words = random_words(100, seed)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(0, 100, 7)] = rng.choice(["one", "other"])
        texts.append(" ".join(words))
    chain_words = random_words(400, seed=4)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "block_shingles"), [(2, 1 << 20), (5, 1000)])
def test_groups_match_brute_force_with_and_without_bucket_splitting(
    spark, monkeypatch, width, block_shingles
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", block_shingles)
    texts = make_near_duplicate_texts()
    groups_df = group_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), SimilarityConfig(width)
    )
    assert collect_sorted_rows(groups_df) == brute_force_deduplicate(texts, width)


def test_pruning_skewed_buckets_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 1500)
    # Disable hub linking so that every edge has to survive pruning.
    empty_edges_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(
        near_duplicates, "_link_to_best_hubs", lambda *_: empty_edges_df
    )
    original_prune = near_duplicates._thin_crowds
    max_blocks = []

    def prune_spy(members_df, *args):
        pruned_df = original_prune(members_df, *args)
        for df in (members_df, pruned_df):
            max_blocks.append(df.selectExpr("max(outer_blocks)").first()[0])
        return pruned_df

    monkeypatch.setattr(near_duplicates, "_thin_crowds", prune_spy)
    # The shared passage has 100 shingles, so two texts match if their suffixes total at most 25 words.
    suffixes = [random_text(13 + seed % 20, seed) for seed in range(10, 310)]
    suffixes += [
        random_text(9, seed=2),
        random_text(12, seed=3),
        random_text(60, seed=4),
        random_text(62, seed=4),
    ]
    texts = [f"{random_text(104, seed=1)} {suffix}" for suffix in suffixes]
    groups_df = group_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    assert collect_sorted_rows(groups_df) == brute_force_deduplicate(texts, 5)
    assert (
        max_blocks[0] >= 8 and max_blocks[1] <= near_duplicates._MOST_BLOCKS_UNTHINNED
    )


def make_texts_just_below_threshold(pool):
    """Wrap a 100-shingle passage in every prefix/suffix pair from a pool, so no shingle is unique.

    Two texts that share one affix are near-duplicates if their other affixes both have 13 words.
    With the usual 17 words, they share 117 of 151 shingles.
    """
    affixes = [
        random_text(13 if seed < 4 else 17, seed + 10) for seed in range(2 * pool)
    ]
    return [
        f"{prefix} {random_text(104, seed=1)} {suffix}"
        for prefix in affixes[::2]
        for suffix in affixes[1::2]
    ]


def test_rebucketing_texts_just_below_threshold_preserves_all_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 3000)
    empty_edges_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(
        near_duplicates, "_link_to_best_hubs", lambda *_: empty_edges_df
    )
    original_link = near_duplicates._link_outsiders
    max_bucket_sizes = []

    def link_spy(members_df, *args):
        max_bucket_sizes.append(
            members_df.groupBy("bucket").count().groupBy().max("count").first()[0]
        )
        return original_link(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_outsiders", link_spy)
    texts = make_texts_just_below_threshold(pool=24)
    groups_df = group_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    assert collect_sorted_rows(groups_df) == brute_force_deduplicate(texts, 5)
    # The shared passage creates buckets with all 576 texts. Four blocks plus a core hold 90.
    assert max_bucket_sizes[0] <= 90


def test_every_similar_pair_shares_a_prefix_filter_bucket(spark):
    texts = make_near_duplicate_texts()
    df = make_documents_df(spark, list(enumerate(texts)))
    df = df.selectExpr("doc_id AS node", "doc_id AS label", "text")
    members_df = near_duplicates._build_prefix_filter_buckets(df, SimilarityConfig(2))
    buckets = defaultdict(set)
    buckets_as_smaller = defaultdict(set)
    for bucket, node, may_be_smaller in members_df.collect():
        buckets[node].add(bucket)
        buckets_as_smaller[node] |= {bucket} if may_be_smaller else set()
    shingle_sets = [shingles(text, 2) for text in texts]
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            assert (
                buckets[a] & buckets_as_smaller[b] or buckets[b] & buckets_as_smaller[a]
            )


def test_pruning_keeps_pairs_at_threshold_and_all_texts_sharing_an_id(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_MOST_BLOCKS_UNTHINNED", 0)
    empty_edges_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(
        near_duplicates, "_link_to_best_hubs", lambda *_: empty_edges_df
    )
    rows = [
        *[(0, random_text(104, 1)), (1, random_text(84, 1))],
        *[(2, random_text(104, 2)), (3, random_text(83, 2))],
        *[
            (doc_id, f"{random_text(84, 3)} {random_text(10, doc_id)}")
            for doc_id in (4, 5)
        ],
        *[
            (doc_id, f"{random_text(83, 30)} {random_text(10, doc_id)}")
            for doc_id in (6, 7)
        ],
        *[
            (8, random_text(50, 8)),
            (9, random_text(51, 8)),
            (9, random_text(500, 9)),
            (9, None),
        ],
    ]
    groups_df = group_near_duplicates(make_documents_df(spark, rows))
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        8,
        8,
    ]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        random_text(101, 1),
        random_text(81, 1),
        random_text(101, 2),
        random_text(80, 2),
        random_text(6, 3),
        random_text(5, 3),
    ]
    groups_df = group_near_duplicates(
        make_documents_df(spark, list(enumerate(texts))), SimilarityConfig(2)
    )
    assert [row[2] for row in collect_sorted_rows(groups_df)] == [0, 0, 2, 3, 4, 4]


@pytest.mark.parametrize("size", [6, 60, 6000])
def test_minhash_estimate_is_unbiased_even_with_sparse_bins(size):
    estimates = []
    for seed in range(40):
        texts = pa.array(
            [random_text(size + 1, seed), random_text(size // 2 + 1, seed)]
        )
        full_signature, half_signature = compute_signatures(
            build_shingle_sets(texts, 2), bins=240
        )
        estimates.append((full_signature == half_signature).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert np.std(estimates) < 0.06


def test_handles_edge_case_rows(spark):
    long_text = " ".join(map(str, range(700_000)))
    documents = [
        (None, "Same words"),
        (None, "Same words"),
        (1, None),
        (2, " \t\n"),
        (3, " \t\n"),
        (4, "same\x0b WORDS "),
        (4, "same\x0b WORDS "),
        (5, "Same words"),
        (6, "É"),
        (7, "é"),
        (8, long_text),
        (9, long_text + " end"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, documents), "node", "kept", "fingerprint"
    )
    assert collect_sorted_rows(group_near_duplicates(documents)) == [
        *[(None, 1, None, True)] * 2,
        *[(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)],
        *[(4, 1, 4, True)] * 2,
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 699_996, 8, True),
        (9, 699_997, 8, False),
    ]
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, None, 1, 2, 3, 4, 6, 7, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
