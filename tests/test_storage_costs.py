"""Tests for storage layout and the cost of small loads, lookups and joins on large tables."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from leafledger import session
from leafledger.operators.lineage import freeze_partitions, materialize
from leafledger.plain_sql import read_job_sql
from leafledger.plans import compaction, facts, jobs
from leafledger.plans.backfill import backfill_harvests
from leafledger.plans.ingest import apply_queue
from leafledger.plans.journal import rejected_lines
from leafledger.reports.lookups import harvest_yield
from leafledger.schema import (
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    LOTS,
    SALES,
    TASKS,
)
from leafledger.scratch import scratch_space
from leafledger.sources import Database, narrowing
from tests.support import (
    assert_matches_sql,
    make_df,
    recorded_plans,
    rows_moved,
    collect_sorted_rows,
    stop_before_commit,
)

NUM_ROWS = 400_000


@pytest.fixture(autouse=True)
def no_table_is_small(spark, monkeypatch):
    monkeypatch.setattr(narrowing, "_SMALL_TABLE_BYTES", 0)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def populate_table(database, table, num_rows):
    """Append rows in unsorted key order, setting each foreign key to the row's primary key."""
    key = col("id") * 7919 % num_rows
    values = (
        (key if f.parent else lit(None)).cast(f.type).alias(f.name)
        for f in table.values
    )
    database.append(
        table,
        database.spark.range(num_rows).select(key.alias(table.key), *values),
        "old",
    )


@pytest.mark.parametrize("count", [100, 1000])
def test_small_load_avoids_full_table_shuffle(spark, database, count):
    for table in (HARVESTS, DELIVERIES):
        populate_table(database, table, NUM_ROWS)
    sent_at = datetime(2025, 6, 1)
    rows = [
        (n, n, sent_at, NUM_ROWS - 1 + n, n * 397 if n != 1 else NUM_ROWS)
        for n in range(count)
    ]
    with rows_moved(spark) as metrics:
        apply_queue(database, DELIVERY_QUEUE, make_df(spark, DELIVERY_QUEUE, *rows))
    assert 0 < metrics["shuffled"] < 30 * count
    assert collect_sorted_rows(
        rejected_lines(database, DELIVERY_QUEUE), "id_fila", "reason"
    ) == [
        (0, "duplicate_key"),
        (1, "unknown_parent"),
    ]


@pytest.mark.parametrize(
    ("job", "in_filter", "broadcast"),
    [
        (jobs.replay_rejected_sales, 128, 1000),
        (jobs.append_deliveries, 0, 0),
        (jobs.insert_all_or_nothing, 20, 1000),
    ],
)
def test_validation_results_match_across_key_filter_strategies(
    spark, monkeypatch, small_folder, job, in_filter, broadcast
):
    monkeypatch.setattr(narrowing, "_MOST_KEYS_IN_FILTER", in_filter)
    monkeypatch.setattr(narrowing, "_MOST_KEYS_TO_BROADCAST", broadcast)
    assert_matches_sql(job(spark, small_folder), read_job_sql(job), small_folder)


def test_load_writes_only_validated_rows_journal_and_records(spark, database):
    sent_at = datetime(2025, 6, 1)
    rows = [
        (n, n // 3, sent_at, None, None, None, "x" if n % 30 == 4 else n)
        for n in range(900)
    ]
    with recorded_plans(spark) as write_plans:
        apply_queue(
            database, HARVEST_QUEUE, make_df(spark, HARVEST_QUEUE, *reversed(rows))
        )
    assert len(write_plans) == 3
    stored_rows = collect_sorted_rows(
        database.read(HARVESTS), "id_cosechas", "kilos_cosechados"
    )
    assert stored_rows == list(
        enumerate((n for n in range(900) if n // 3 % 10 != 1), 1)
    )


def test_max_key_lookup_scans_each_load_once(spark, database):
    def get_max_key_and_rows_read():
        with rows_moved(spark) as metrics:
            max_key = Database(spark, database.location).largest_key(HARVESTS)
        return max_key, metrics["read"]

    assert get_max_key_and_rows_read() == (0, 0)
    populate_table(database, HARVESTS, NUM_ROWS)
    assert [get_max_key_and_rows_read(), get_max_key_and_rows_read()] == [
        (NUM_ROWS - 1, NUM_ROWS),
        (NUM_ROWS - 1, 0),
    ]
    database.append(HARVESTS, make_df(spark, HARVESTS, (-7,)), "lower")
    assert get_max_key_and_rows_read() == (NUM_ROWS - 1, 1)
    with stop_before_commit("lost"):
        database.append(HARVESTS, make_df(spark, HARVESTS, (2**50,)), "lost")
    database.append(HARVESTS, make_df(spark, HARVESTS, (2**40,), (None,)), "higher")
    assert [get_max_key_and_rows_read(), get_max_key_and_rows_read()] == [
        (2**40, 2),
        (2**40, 0),
    ]
    assert database.largest_key(HARVESTS, make_df(spark, HARVESTS, (2**41,))) == 2**41
    assert spark.table(database.name_of(HARVESTS)).count() == NUM_ROWS + 3

    database.replace(HARVESTS, make_df(spark, HARVESTS, (-3,)))
    assert [get_max_key_and_rows_read(), get_max_key_and_rows_read()] == [
        (-3, 1),
        (-3, 0),
    ]


def test_compaction_reduces_rows_scanned_by_lookup(spark, database):
    populate_table(database, HARVESTS, NUM_ROWS)
    keys_df = spark.range(11, NUM_ROWS + 12, NUM_ROWS // 10).toDF("id_cosechas")
    scan_ratios = []
    for _ in range(2):
        with rows_moved(spark) as metrics:
            actual = collect_sorted_rows(
                harvest_yield(database.read(HARVESTS), database.read(LOTS), keys_df)
            )
        assert actual == [(key, 0, False) for (key,) in collect_sorted_rows(keys_df)]
        scan_ratios.append(metrics["read"] / NUM_ROWS)
        compaction.compact_tables(database)
    assert scan_ratios[0] > 0.9 and scan_ratios[1] < 0.06

    files = (
        pq.read_table(urlparse(file).path)
        for file in database.read(HARVESTS).inputFiles()
    )
    keys_per_file = sorted(file["id_cosechas"].to_pylist() for file in files)
    assert 1 < len(keys_per_file) <= 5 and sum(keys_per_file, []) == list(
        range(NUM_ROWS)
    )


def test_compaction_is_crash_safe_and_keeps_loads_readable_and_idempotent(
    spark, database
):
    loads = {"one": [(5, None, None, "Poda"), (1,)], "two": [(3, None, None, "Poda")]}
    for load_id, rows in loads.items():
        database.append(TASKS, make_df(spark, TASKS, *rows), load_id)
    original_rows = collect_sorted_rows(database.read(TASKS))
    with stop_before_commit("/tarea/v000002"):
        compaction.compact_tables(database)
    assert collect_sorted_rows(database.read(TASKS)) == original_rows

    assert collect_sorted_rows(jobs.compact_database(spark, database.location)) == [
        ("tarea", key, None, 1) for key in (1, 3, 5)
    ]
    files = database.read(TASKS).inputFiles()
    database.append(TASKS, make_df(spark, TASKS, *loads["two"]), "two")
    compaction.compact_tables(database)
    assert database.read(TASKS).inputFiles() == files
    assert collect_sorted_rows(spark.table(database.name_of(TASKS))) == original_rows

    database.append(TASKS, make_df(spark, TASKS, (2,)), "three")
    for _ in range(2):
        assert collect_sorted_rows(
            database.read(TASKS, ["one", "three"]), "id_tarea"
        ) == [(1,), (2,), (5,)]
        assert database.read(TASKS).count() == 4
        compaction.compact_tables(database)


def test_backfill_is_idempotent_after_compaction(spark, database):
    database.append(LOTS, make_df(spark, LOTS, (1,), (2,)), "old")
    backfilled_rows = collect_sorted_rows(
        backfill_harvests(database, date(2016, 3, 1), seed=1)
    )
    compaction.compact_tables(database)
    assert (
        collect_sorted_rows(backfill_harvests(database, date(2016, 3, 1), seed=1))
        == backfilled_rows
    )
    assert database.read(HARVESTS).count() == 6


def test_bucketed_deliveries_and_harvests_join_without_shuffle(spark, database):
    for table, num_rows in (
        (HARVESTS, 50_000),
        (DELIVERIES, 50_000),
        (SALES, 100),
        (LOTS, 100),
    ):
        populate_table(database, table, num_rows)
    results, rows_shuffled = [], []
    for _ in range(2):
        with rows_moved(spark) as metrics:
            results.append(
                collect_sorted_rows(
                    facts.aggregate_lot_facts(*map(database.read, facts.FACT_INPUTS))
                )
            )
        rows_shuffled.append(metrics["shuffled"])
        compaction.bucket_tables(database, [DELIVERIES, HARVESTS, CUSTOMERS])
    assert (
        results[0] == results[1]
        and rows_shuffled[0] > 100_000
        and rows_shuffled[1] < 1000
    )

    database.append(HARVESTS, make_df(spark, HARVESTS, (-1,)), "later")
    assert database.read(HARVESTS).count() == 50_001


def test_bucketed_fact_table_matches_reference_sql(spark, odd_folder, empty_folder):
    for folder in (odd_folder, empty_folder):
        result = jobs.yield_fact_bucketed(spark, folder)
        assert_matches_sql(result, read_job_sql(jobs.yield_fact), folder)


def test_scratch_space_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = freeze_partitions(materialize(spark.range(3)))
    with scratch_space(spark) as scratch_dir:
        assert freeze_partitions(materialize(spark.range(5))).count() == 5
        assert len(list(Path(urlparse(scratch_dir).path).iterdir())) == 2
    assert not Path(urlparse(scratch_dir).path).exists()
    assert freeze_partitions(materialize(outer_df)).count() == 3
