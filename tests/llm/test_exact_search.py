import math

import numpy as np
import pytest

from leafledger.llm import exact_search
from leafledger.llm.exact_search import ApproximationFile
from leafledger.llm.vectors import to_fixed_point
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import collect_sorted_rows


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


@pytest.fixture(scope="module")
def vectors():
    """Mix random vectors, a tight cluster, duplicates (a third of all rows) and zero vectors."""
    rng = np.random.default_rng(1)
    uniform = rng.integers(-1000, 1000, (280, 12))
    cluster = uniform[0] + rng.integers(-2, 3, (100, 12))
    groups = [uniform, cluster, np.tile(uniform[1], (200, 1)), np.zeros((20, 12), int)]
    return dict(enumerate(rng.permutation(np.concatenate(groups)).tolist()))


@pytest.mark.parametrize(("bits", "tile_rows"), [(8, 8192), (2, 50)])
def test_results_match_brute_force_regardless_of_quantization(
    spark, vectors, bits, tile_rows
):
    df = make_embeddings_df(spark, list(vectors.items()), "long")
    result_df = ApproximationFile.build(df, bits).search(
        df.filter("vec_id % 5 = 0"), 10, tile_rows
    )
    assert collect_sorted_rows(result_df) == brute_force_search(
        vectors, range(0, 600, 5), 10
    )


def test_index_prunes_most_rows_and_upper_bounds_candidate_scores(spark, vectors):
    index = ApproximationFile.build(
        make_embeddings_df(spark, list(vectors.items()), "long")
    )
    candidates = index.candidates(index.vectors, k=10).collect()
    assert len(candidates) < 0.1 * len(vectors) ** 2
    assert all(
        np.dot(vectors[query_id], vectors[vec_id]) <= bound
        for query_id, vec_id, bound in candidates
    )


def test_more_tiles_do_not_increase_candidate_count(spark, monkeypatch):
    points = np.random.default_rng(2).integers(-1000, 1000, (4096, 16))
    df = make_embeddings_df(spark, list(enumerate(points.tolist())), "long")
    index = ApproximationFile.build(df)
    scan_results = []
    original_search = exact_search.search_in_tiles
    queries = index.vectors.filter("vec_id < 40")
    single_tile_candidates = collect_sorted_rows(
        index.candidates(queries, 10, tile_rows=4096)
    )

    def search_spy(*args):
        scan_results.append(original_search(*args))
        return scan_results[-1]

    monkeypatch.setattr(exact_search, "search_in_tiles", search_spy)
    assert (
        collect_sorted_rows(index.candidates(queries, 10, tile_rows=64))
        == single_tile_candidates
    )
    assert len(single_tile_candidates) < 40 * 20
    # Pruned independently, each of the 64 tiles would emit more than ten rows per query.
    assert sum(scan_df.count() for scan_df in scan_results) < 40 * 220


def test_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, None),
        (4, [1.0, None]),
        (5, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (7, [-3e38, 0.0]),
        (8, [0.5, 0.0, 9.0]),
        (None, [2.0, 2.0]),
    ]
    fixed_point_df = to_fixed_point(
        with_conflicting_columns(
            make_embeddings_df(spark, rows), "part", "score", "cells"
        )
    )
    result_df = ApproximationFile.build(fixed_point_df).search(
        fixed_point_df.filter("vec_id IN (0, 3, 5)")
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 8, 1024 * 512),
        (0, 3, 2, 0),
        (0, 4, 7, -(2**63)),
    ]


def test_scores_are_exact_beyond_double_precision(spark):
    vectors = {0: [2**30, 1], **{vec_id: [2**30, vec_id] for vec_id in range(1, 40)}}
    df = make_embeddings_df(spark, list(vectors.items()), "long")
    result_df = ApproximationFile.build(df).search(df.filter("vec_id = 0"), k=3)
    assert collect_sorted_rows(result_df) == brute_force_search(vectors, [0], 3)


@pytest.mark.parametrize("rows", [[], [(0, [])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = make_embeddings_df(spark, rows, "long")
    assert ApproximationFile.build(rows).search(rows).collect() == []
