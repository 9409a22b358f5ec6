import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from leafledger.llm import mixing
from leafledger.llm.mixing import cycle_weights, pivotal_round, plan_mix, apply_mix_plan
from leafledger.llm.recipe import plan_source_mix, read_table
from tests.llm.corpus import make_documents_df, table, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_rows


def test_pivotal_round_preserves_total_and_expected_values():
    sizes = np.array([1, 7, 30, 30, 200, 5])
    probabilities = np.array([0.1, 0.5, 0.9, 0.3, 0.35, 1.0])
    rng = np.random.default_rng(1)
    results = np.array(
        [pivotal_round(sizes * probabilities, sizes, rng) for _ in range(5000)]
    )
    assert results.sum(axis=1) == pytest.approx(sizes @ probabilities)
    assert ((results > 0) & (results < sizes)).sum(axis=1).max() == 1
    assert results.mean(axis=0) / sizes == pytest.approx(probabilities, abs=0.025)


def test_redistributes_excess_from_capped_sources(spark):
    # With 300 words split 5:2:1:5, "B" hits its cap of 20, then the null source hits its own cap.
    sizes = {"B": 10, "a": 60, "é": 65, None: 65}
    rows = [
        (doc_id, "word " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    targets = dict(
        collect_rows(
            plan_source_mix(make_documents_df(spark, rows)), "source", "target"
        )
    )
    assert targets == pytest.approx({"B": 20, "a": 100, "é": 50, None: 130})


def test_source_totals_are_within_half_a_document_of_targets_with_deep_tree(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_FAN_IN", 12)
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), rng.choice("aaaabcde"))
        for doc_id in range(2000)
    ]
    plan_df = plan_source_mix(make_documents_df(spark, rows))
    sampled_words, targets = Counter(), {}
    for row in plan_df.collect():
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
        targets[row.source] = row.target
    assert sampled_words == pytest.approx(targets, abs=20)
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(len(row[1]) / 2 for row in rows)
    )

    reordered_df = make_documents_df(spark, rows[::-1]).repartition(5)
    assert collect_sorted_rows(plan_source_mix(reordered_df)) == collect_sorted_rows(
        plan_df
    )
    assert collect_sorted_rows(
        plan_source_mix(make_documents_df(spark, rows), seed=1)
    ) != collect_sorted_rows(plan_df)


def reference_pivotal_round(masses, sizes, rng):
    """Apply sequential pivotal rounding, pairing the current pivot with each item in turn."""
    masses, pivot = list(masses), 0
    for i in range(1, len(masses)):
        max_increase = min(sizes[pivot] - masses[pivot], masses[i])
        max_decrease = min(masses[pivot], sizes[i] - masses[i])
        delta = (
            max_increase
            if rng.random() * (max_increase + max_decrease) < max_decrease
            else -max_decrease
        )
        masses[pivot], masses[i] = masses[pivot] + delta, masses[i] - delta
        pivot = pivot if 0 < masses[pivot] < sizes[pivot] else i
    return tuple(masses)


def test_pivotal_round_distribution_matches_sequential_reference():
    masses, sizes = [2, 3, 4], [5, 4, 6]
    py_rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    expected = Counter(
        reference_pivotal_round(masses, sizes, py_rng) for _ in range(8000)
    )
    arrays = np.array(masses), np.array(sizes)
    actual = Counter(tuple(pivotal_round(*arrays, np_rng)) for _ in range(8000))
    assert actual == pytest.approx(expected, abs=220)


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sources, cycle([5, 2, 1]))), {}
    while True:
        share = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * share > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * share for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sample_targets_match_reference_redistribution(spark, medium_folder):
    docs_df = read_table(spark, medium_folder, "documents")
    sizes = Counter()
    for source, text in collect_rows(docs_df, "source", "text"):
        sizes[source] += len((text or "").encode().split())
    targets = dict(collect_rows(plan_source_mix(docs_df), "source", "target"))
    assert targets == pytest.approx(reference_targets(sizes))


def test_remainder_of_exactly_half_rounds_down(spark):
    plan_df = plan_source_mix(make_documents_df(spark, [(1, "one two", "a")]))
    assert collect_rows(plan_df, "target", "copies") == [(3.0, 1)]


def test_handles_edge_case_rows(spark):
    docs = [
        (None, "no id", "a"),
        (1, None, "a"),
        (2, " \n", "blank"),
        *[(3, "one word", None)] * 3,
        (3, "another text", None),
        (4, "w " * 500_000, "a"),
        (5, "has no weight", "b"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, docs), "size", "key", "copies", "identity", "document"
    )
    weights_df = table(
        spark, "source string, weight int", [("a", 1), (None, 1), ("blank", 1)]
    )
    plan_df = plan_mix(docs, weights_df, budget=5)
    assert collect_sorted_rows(
        plan_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 2, 500_002, 1_000_004, 4),
        (1, 0, 500_002, 1_000_004, 0),
        (2, 0, 0, 0, 0),
        (3, 1, 3, 6, 2),
        (3, 2, 3, 6, 4),
        (4, 500_000, 500_002, 1_000_004, 1_000_000),
        (5, 3, 3, 0, 0),
    ]
    mixed_df = apply_mix_plan(docs, plan_df)
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id", "copies") == [
        (doc_id, "extra") for doc_id in (None, None, 3, 3, 3, 3, 4, 4)
    ]


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        apply_mix_plan(
            docs_df, plan_mix(docs_df, cycle_weights(docs_df, [1]))
        ).collect()
        == []
    )
