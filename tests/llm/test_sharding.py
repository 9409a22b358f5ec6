import math
import re
from collections import Counter
from itertools import groupby

import pytest
from xxhash import xxh64_intdigest

from leafledger.llm import jobs
from leafledger.llm.sharding import (
    assign_shards,
    rendezvous_shard,
    find_shard_moves,
    write_shards,
)
from tests.llm.corpus import make_documents_df, with_conflicting_columns
from tests.support import get_physical_plan, collect_rows, collect_sorted_rows

NUM_KEYS = 40_000


def test_shard_sizes_are_proportional_to_weights(spark):
    counts_df = (
        spark.range(NUM_KEYS).groupBy(rendezvous_shard("id", [1, 2, 0, 5])).count()
    )
    assert dict(counts_df.collect()) == pytest.approx(
        {0: 5000, 1: 10_000, 3: 25_000}, rel=0.05
    )


def reference_shard(key, weights):
    """Compute a key's shard in Python. Like Spark, start at seed 42 and seed each hash with the last."""
    scores = []
    for shard, weight in enumerate(weights):
        digest = xxh64_intdigest(shard.to_bytes(4, "little"), 42)
        digest = digest if key is None else xxh64_intdigest(str(key).encode(), digest)
        scores.append(
            -math.log(((digest >> 12) + 0.5) / 2**52) / weight if weight else math.inf
        )
    return scores.index(min(scores))


def test_shards_and_slots_match_reference_implementation(spark):
    keys = [None, *range(-200, 200)]
    weights = [1, 2.5, 0, 4]
    shard_sizes = Counter()
    expected = []
    for key in keys:
        shard = reference_shard(key, weights)
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = assign_shards(
        make_documents_df(spark, [(key,) for key in keys]), "doc_id", weights
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == expected


def test_job_treats_null_text_as_empty(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    sharded_df = jobs.document_shards(spark, str(tmp_path))
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32", "shard", "grown_shard"
    ) == [
        (key, 16, 0, reference_shard(key, [1] * 40), reference_shard(key, [1] * 41))
        for key in (1, 2)
    ]


def test_adding_a_shard_moves_only_its_share_of_keys(spark):
    moves_df = find_shard_moves(spark.range(NUM_KEYS), "id", [1] * 9, [1] * 10)
    assert Counter(collect_rows(moves_df, "new_shard")) == {
        (9,): pytest.approx(NUM_KEYS / 10, rel=0.05)
    }


def test_removing_a_shard_moves_only_its_keys(spark):
    moves_df = find_shard_moves(spark.range(NUM_KEYS), "id", [1, 1, 2], [1, 0, 2])
    assert set(collect_rows(moves_df, "old_shard", "new_shard")) == {(1, 0), (1, 2)}


def test_shard_assignment_is_independent_of_key_type(spark):
    keys_df = spark.range(500).selectExpr("id", "int(id) AS narrow")
    shard_differs = rendezvous_shard("id", [1] * 40) != rendezvous_shard(
        "narrow", [1] * 40
    )
    assert keys_df.where(shard_differs).isEmpty()


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_edge_case_rows_get_contiguous_slots(spark):
    documents = [(key, "text") for key in range(200)] + [(7, "")] * 100
    documents += [(None, None), (None, "x" * 3_000_000)]
    documents = with_conflicting_columns(
        make_documents_df(spark, documents),
        "shard",
        "key",
        "record",
        "number",
        "_range",
    )
    sharded_df = assign_shards(documents, "doc_id", [1] * 5)

    assert sharded_df.columns == [*documents.columns, "slot"]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        documents.drop("shard")
    )
    assignments = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id")
    for _, shard_rows in groupby(assignments, lambda row: row[0]):
        _, slots, keys = zip(*shard_rows)
        assert list(slots) == list(range(len(slots)))
        assert list(keys) == sorted(keys, key=lambda key: -1 if key is None else key)
    assert len({(key, shard) for shard, _, key in assignments}) == 201
    assert assign_shards(make_documents_df(spark, []), "doc_id", [1]).collect() == []


def test_written_shards_contain_every_record(spark, tmp_path):
    write_shards(spark.range(300), "id", [1, 1, 1], str(tmp_path / "out"))
    shard_dfs = [
        spark.read.parquet(str(tmp_path / "out" / f"shard={n}")) for n in range(3)
    ]
    assert sorted(
        row.id for shard_df in shard_dfs for row in shard_df.collect()
    ) == list(range(300))
