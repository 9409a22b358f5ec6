import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from leafledger.defaults import SEED
from leafledger.llm.learned_index import LearnedIndex
from leafledger.llm.routing import balanced_partition, build_knn_graph
from tests.llm.corpus import make_embeddings_df, with_conflicting_columns
from tests.support import collect_sorted_rows


def exact_nearest_neighbours(points, query_id, k=10):
    order = np.argsort(np.linalg.norm(points - points[query_id], axis=1), kind="stable")
    return order[order != query_id][:k].tolist()


def make_clustered_points(count, clusters=40):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 3, (clusters, 16))
    return centres[rng.integers(clusters, size=count)] + rng.normal(size=(count, 16))


def points_to_df(spark, points):
    return make_embeddings_df(spark, list(enumerate(points.tolist())), "double")


def comparisons_per_query(index, queries_df, min_probability):
    return index.comparisons(queries_df, min_probability) / queries_df.count()


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = make_clustered_points(1600)
    graph = build_knn_graph(points)
    labels = balanced_partition(points, graph, 10, np.random.default_rng(0))
    assert sorted(graph[7]) == sorted(exact_nearest_neighbours(points, 7))
    assert all(144 <= size <= 176 for size in np.bincount(labels))
    assert (labels[graph] != labels[:, None]).mean() < 0.15


@pytest.mark.parametrize(
    ("points", "most_visited"),
    [
        (make_clustered_points(4000), 0.15),
        (np.random.default_rng(3).normal(size=(4000, 32)), 0.7),
    ],
)
def test_recall_holds_for_held_out_queries(spark, points, most_visited):
    embeddings_df = points_to_df(spark, points)
    index = LearnedIndex.build(embeddings_df, sample_size=1500)
    min_probability, recall = index.tune(embeddings_df.filter("vec_id % 25 = 1"))
    queries_df = embeddings_df.filter("vec_id % 25 = 0")
    results = collect_sorted_rows(index.search(queries_df, min_probability))

    assert index.rows.count() == len(points) and recall >= 0.96
    assert comparisons_per_query(
        index, queries_df, min_probability
    ) <= most_visited * len(points)
    ground_truth = {
        query_id: exact_nearest_neighbours(points, query_id)
        for query_id in range(0, 4000, 25)
    }
    assert (
        sum(vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in results)
        >= 0.9 * 1600
    )
    distances = [
        math.dist(points[query_id], points[vec_id])
        for query_id, _, vec_id, _ in results
    ]
    assert [score for *_, score in results] == pytest.approx(distances, rel=1e-14)


def test_leaf_size_is_bounded_and_query_cost_scales_sublinearly(spark):
    comparisons = []
    for count in (8000, 32_000):
        points = make_clustered_points(count, clusters=count // 100)
        embeddings_df = points_to_df(spark, points)
        index, queries_df = LearnedIndex.build(embeddings_df), embeddings_df.filter(
            "vec_id < 512"
        )
        min_probability, recall = index.tune(queries_df)
        comparisons.append(comparisons_per_query(index, queries_df, min_probability))
        leaf_sizes = [size for _, size in index.rows.groupBy("part").count().collect()]
        assert recall >= 0.9 and sum(leaf_sizes) == count and max(leaf_sizes) <= 192
    results = collect_sorted_rows(
        index.search(embeddings_df.filter("vec_id >= 31900"), min_probability)
    )
    ground_truth = {
        query_id: exact_nearest_neighbours(points, query_id)
        for query_id in range(31_900, 32_000)
    }
    assert (
        sum(vec_id in ground_truth[query_id] for query_id, _, vec_id, _ in results)
        >= 900
    )
    assert len(index.levels) > 1 and comparisons[1] < 2 * comparisons[0]


@pytest.mark.parametrize("count", [16, 13])
def test_tune_reports_held_out_recall_or_falls_back_to_all_queries(spark, count):
    points = np.random.default_rng(3).normal(size=(1000, 32))
    embeddings_df = points_to_df(spark, points)
    index = LearnedIndex.build(embeddings_df)
    queries_df = embeddings_df.filter(f"vec_id < {count}")
    shuffled_ids = [
        row.vec_id
        for row in queries_df.orderBy(xxhash64("vec_id", lit(SEED))).collect()
    ]
    min_probability, recall = index.tune(queries_df, sample_size=8)

    eval_ids = shuffled_ids[8:] if count == 16 else shuffled_ids
    results = collect_sorted_rows(
        index.search(
            embeddings_df.filter(col("vec_id").isin(eval_ids)), min_probability
        )
    )
    hits = sum(
        vec_id in exact_nearest_neighbours(points, query_id)
        for query_id, _, vec_id, _ in results
    )
    assert recall == hits / (10 * len(eval_ids))
    assert min_probability == pytest.approx(
        index.tune(embeddings_df.filter(col("vec_id").isin(shuffled_ids[:8])))[0]
    )


def test_probing_all_partitions_matches_brute_force_with_duplicates(spark):
    points = make_clustered_points(600) + 1e6
    points[::3] = points[0]
    embeddings_df = points_to_df(spark, points)
    index = LearnedIndex.build(embeddings_df)
    result_df = index.search(
        embeddings_df.filter("vec_id % 4 = 0"), least_chance=0, tile_rows=60
    )
    assert collect_sorted_rows(result_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, vec_id)
        for query_id in range(0, 600, 4)
        for rank, vec_id in enumerate(exact_nearest_neighbours(points, query_id), 1)
    ]
    assert (
        index.search(embeddings_df.filter("vec_id = 1"), least_chance=1, k=300).count()
        == 300
    )


def test_handles_edge_case_rows(spark):
    embeddings = [
        (0, [3.0, 4.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [3.0, 8.0]),
        (3, [0.0, 0.0]),
        (4, []),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [3.0, 4.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, embeddings), "part", "parts", "score"
    )
    result_df = LearnedIndex.build(embeddings).search(
        embeddings.filter("vec_id IN (0, 3, 7)"), least_chance=1
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 4.0), (0, 2, 2, 4.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    rows = make_embeddings_df(spark, rows)
    index = LearnedIndex.build(rows)
    assert index.search(rows, index.tune(rows).least_chance).collect() == []
