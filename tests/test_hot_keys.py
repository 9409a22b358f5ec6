"""Data skew tests: hot keys must be split across tasks without changing the results."""

import random

import pytest

from leafledger.analytics import harvests, jobs
from leafledger.integrity import jobs as integrity
from leafledger.operators.skew import split_hot_groups
from leafledger.plain_sql import read_job_sql
from leafledger.reports import jobs as reports
from leafledger.schema import (
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVESTS,
    LOTS,
    SALES,
    TASKS,
    WORKERS,
)
from leafledger.session import settings
from leafledger.sources import read_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    write_input_folder,
)

MINI_CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_only_groups_above_limit_are_hot(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(
        "leafledger.operators.skew._MOST_KEYS_TO_BROADCAST", broadcast_keys
    )
    df = spark.createDataFrame([(1,), (2,), (2,), (3,), (3,), (3,)], "key int")
    normal_df, hot_df = split_hot_groups(df, ["key"], limit=2)
    assert (collect_sorted_rows(normal_df), collect_sorted_rows(hot_df)) == (
        [(1,), (2,), (2,)],
        [(3,)] * 3,
    )


@pytest.mark.parametrize("hot_above", [0, 12], ids=["all lots hot", "some lots hot"])
@pytest.mark.parametrize(
    ("analysis", "job", "tables"),
    [
        (harvests.harvest_campaigns, jobs.harvest_campaigns, [HARVESTS]),
        (harvests.tasks_before_harvest, jobs.tasks_before_harvest, [HARVESTS, TASKS]),
        (harvests.harvest_outliers, jobs.harvest_outliers, [HARVESTS]),
    ],
)
def test_hot_lot_results_match_reference_sql(
    spark, odd_folder, analysis, job, tables, hot_above
):
    result_df = analysis(*read_tables(spark, odd_folder, *tables), hot_above=hot_above)
    assert_matches_sql(result_df, read_job_sql(job), odd_folder)


@pytest.fixture(scope="module")
def skewed_folder(tmp_path_factory):
    """Write tables with a third of the rows on one parent key, in multiple files as on a cluster."""
    rng = random.Random(9)
    parent_tables = {
        table: [(key,) for key in range(300)] for table in (LOTS, WORKERS, CUSTOMERS)
    }
    folder = write_input_folder(tmp_path_factory.mktemp("skewed"), parent_tables)

    def sample_fk():
        return 0 if rng.random() < 1 / 3 else rng.randrange(300)

    for part in range(8):
        keys = range(part, 24_000, 8)
        add_parquet_file(
            folder, HARVESTS, [(key, sample_fk(), sample_fk(), None, 7) for key in keys]
        )
        add_parquet_file(folder, DELIVERIES, [(key, sample_fk()) for key in keys])
        add_parquet_file(
            folder, SALES, [(key, sample_fk(), sample_fk(), None, 5) for key in keys]
        )
        add_parquet_file(
            folder, DELIVERY_QUEUE, [(key, 1, None, None, key) for key in keys]
        )
    return folder


@pytest.mark.parametrize(
    ("job", "hot_joins"),
    [
        (reports.harvest_detail, 2),
        (reports.harvest_yield, 1),
        (reports.sql_functions, 1),
        (integrity.orphan_rows, 5),
        (jobs.sale_traceability, 5),
        (jobs.yield_fact_by_dimensions, 3),
    ],
)
def test_skewed_joins_are_split_when_broadcast_is_disabled(
    spark, skewed_folder, job, hot_joins
):
    with settings(spark, MINI_CLUSTER_SETTINGS):
        result_df = job(spark, skewed_folder)
        result_df.collect()
    assert get_physical_plan(result_df).count("skew=true") == hot_joins
