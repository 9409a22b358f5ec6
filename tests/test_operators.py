"""Tests for the generic operators against brute-force reference implementations."""

import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, product
from statistics import median
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc_nulls_last, expr, lit, spark_partition_id

from leafledger.operators import joins
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.graphs import (
    connected_components,
    find_nearest_sources,
    build_star_edges,
)
from leafledger.operators.lineage import materialize, get_checkpoint_dir
from leafledger.operators.ordering import add_row_numbers, running_total
from leafledger.operators.quantiles import exact_median
from leafledger.operators.similarity import build_one_edit_edges
from leafledger.session import settings
from tests.support import recorded_plans, collect_rows, collect_sorted_rows


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing, which would merge small inputs into one partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def reference_connected_components(edges):
    component = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_ordered_and_distributed(
    spark, many_partitions, partitions
):
    rows = [(key, None if key % 5 == 0 else key % 3) for key in range(-50, 450)]
    df = spark.createDataFrame(rows, "key long, value int").repartition(partitions)
    numbered_df = add_row_numbers(
        df, [desc_nulls_last("value"), "key"], "number", after=2**40
    )
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert collect_rows(numbered_df) == [
        (2**40 + i, *row) for i, row in enumerate(sorted_rows, 1)
    ]
    partition_sizes_df = numbered_df.groupBy(spark_partition_id()).count()
    assert max(size for _, size in partition_sizes_df.collect()) < len(rows) / 5


def test_running_totals_carry_across_range_partitions(spark, many_partitions):
    amounts = [
        None if key % 11 == 0 else Decimal(key * 37 % 101 - 30) / 100
        for key in range(300)
    ]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "key int, amount decimal(10,2)"
    )
    totals = list(accumulate(amount or 0 for amount in amounts))
    result_df = running_total(df.repartition(5), ["key"], "amount")
    assert collect_sorted_rows(
        result_df, "key", "position", "running_total", "grand_total"
    ) == [(key, key + 1, total, totals[-1]) for key, total in enumerate(totals)]


def test_exact_median_with_middle_values_in_different_buckets(spark):
    rng = random.Random(5)
    groups = [
        [7],
        [1, 2],
        [-(2**31), 2**31 - 1],
        [65_535, 65_536],
        [-1, 0],
        [4, 4, 4, 9],
    ]
    groups += [
        [rng.randint(-4, 4) * 40_000 for _ in range(size)] for size in range(1, 40)
    ]
    rows = [(group, value) for group, values in enumerate(groups) for value in values]
    histogram_df = spark.createDataFrame(rows, "g int, v int").groupBy("g", "v").count()
    assert collect_sorted_rows(exact_median(histogram_df, ["g"], "v")) == list(
        enumerate(map(median, groups))
    )


def test_star_edges_connect_each_member_to_group_minimum(spark):
    members_df = spark.range(5, 1005).select(lit("all").alias("group"), "id")
    assert collect_sorted_rows(build_star_edges(members_df, ["group"], "id")) == [
        (5, b) for b in range(6, 1005)
    ]


def test_connected_components_on_chain_star_and_random_edges(spark, many_partitions):
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(-100, 200)]
    star = [(2**40, node) for node in range(1000, 1200)]
    random_edges = [
        (rng.randrange(5000, 5300), rng.randrange(5000, 5300)) for _ in range(160)
    ]
    edges = [*chain, *star, *random_edges, (9000, 9000), (1, 0), (0, 1)]
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(result_df) == sorted(
        reference_connected_components(edges).items()
    )


def test_nearest_sources_match_reference_search(spark):
    rng = random.Random(8)
    members = {(0, rng.randrange(60), rng.randrange(70)) for _ in range(150)}
    members |= {(1, step, step + offset) for step in range(9) for offset in (0, 1)}
    sources = {(0, 3), (0, 40), (0, 999), (1, 0), (2, 5)}
    groups = defaultdict(set)
    for scope, group, node in members:
        groups[scope, group].add(node)
    nearest = {key: (0, key[1]) for key in sources}
    for _ in range(80):
        for (scope, _group), nodes in groups.items():
            for src, dst in product(nodes, nodes):
                if (scope, src) in nearest:
                    candidate = (nearest[scope, src][0] + 1, nearest[scope, src][1])
                    nearest[scope, dst] = min(
                        nearest.get((scope, dst), candidate), candidate
                    )
    result_df = find_nearest_sources(
        spark.createDataFrame(list(members), "scope int, group int, node int"),
        spark.createDataFrame([*sources, (0, 3)], "scope int, node int"),
        "scope",
    )
    expected = sorted((*key, *value) for key, value in nearest.items())
    assert collect_sorted_rows(result_df, "scope", "node", "hops", "source") == expected


def test_one_edit_edges_give_same_components_as_all_pairs_comparison(spark):
    def is_within_one_edit(left, right):
        short, long = sorted((left, right), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(short, long)) <= 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    rng = random.Random(2)
    texts = ["".join(rng.choices("abñ🌱 ", k=rng.randint(1, 7))) for _ in range(250)]
    texts += ["x" * 300 + "a", "x" * 300 + "b", "x" * 299 + "cc", "mesa", "msea", ""]
    for position in range(20):
        word = "".join(rng.choices("abcdefgh", k=rng.choice([15, 16, 17])))
        texts += [
            word,
            word[:position] + rng.choice(["", "ñ", "ññ"]) + word[position + 1 :],
        ]
    texts = list(dict.fromkeys(texts))
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if is_within_one_edit(texts[a], texts[b])
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "node long, text string")
    edges = collect_rows(build_one_edit_edges(df, "node", "text"))
    assert set(edges) <= set(pairs)
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda divisor: 1 / divisor, [1, 0])


def test_nearest_sources_traverses_long_chain_and_prunes_finished_scopes(spark):
    chain = [(7, step, step + offset) for step in range(13) for offset in (0, 1)]
    members_df = spark.createDataFrame(
        [*chain, (8, 0, 0)], "scope int, group int, node int"
    )
    sources_df = spark.createDataFrame([(7, 0), (8, 0)], "scope int, node int")
    with recorded_plans(spark) as plans:
        result_df = find_nearest_sources(members_df, sources_df, "scope")
    assert collect_sorted_rows(result_df.filter("scope = 7"), "node", "hops") == [
        (n, n) for n in range(14)
    ]
    assert any(re.search(r"PartitionFilters: \[[^]]*= 7\)", plan) for plan in plans)


@pytest.mark.parametrize(
    ("value", "fits"),
    [
        ("id", True),
        ("array(id)", True),
        ("repeat('x', 200)", False),
        ("sequence(1, 30)", False),
    ],
)
def test_broadcast_if_small_accounts_for_string_and_array_sizes(
    spark, monkeypatch, capsys, value, fits
):
    monkeypatch.setattr(joins, "_MOST_BYTES_TO_BROADCAST", 1000)
    right_df = joins.broadcast_if_small(
        spark.range(10).withColumn("value", expr(value))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(20).join(right_df, "id").explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == fits
