"""Tests that task count, not task size, grows with table size regardless of session config."""

import re

import pytest
from pyspark.sql.functions import col, when

from leafledger.analytics import jobs
from leafledger.operators import skew
from leafledger.plain_sql import read_job_sql
from leafledger.schema import DELIVERIES, HARVESTS, SALES
from leafledger.session import settings
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    recorded_plans,
    collect_sorted_rows,
    write_input_folder,
)

ROWS_PER_TASK = 50


@pytest.fixture(autouse=True)
def no_table_is_small(spark, monkeypatch):
    monkeypatch.setattr(skew, "_ROWS_HELD_PER_TASK", ROWS_PER_TASK)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def check_job_and_get_key_shuffles(spark, job, path, num_rows, get_parent_key):
    """Assert that a job matches its SQL and return (columns, partition count) for its ID shuffles."""
    keys = range(num_rows)
    tables = {
        HARVESTS: [(key, None, None, None, 7) for key in keys],
        DELIVERIES: [
            (key, get_parent_key(key), "2025-03-01", key % 9 or None) for key in keys
        ],
        SALES: [
            (key, get_parent_key(key), None, None, key % 11 or None) for key in keys
        ],
    }
    folder = write_input_folder(path, tables)
    with recorded_plans(spark) as plans:
        result = job(spark, folder)
    assert_matches_sql(result, read_job_sql(job), folder)
    plan = re.sub(r"#\d+L?", "", "".join([*plans, get_physical_plan(result)]))
    return {
        (cols, int(n))
        for cols, n in re.findall(r"hashpartitioning\((id_[^)]*), (\d+)\)", plan)
    }


@pytest.mark.parametrize("waves", [2, 4])
@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (jobs.harvest_delivery_balance, ["id_entrega", "id_cosechas"]),
        (jobs.monthly_price_per_kilo, ["id_entrega"]),
    ],
)
def test_sales_aggregation_partition_count_scales_with_table_size(
    spark, tmp_path, job, keys, waves
):
    num_tasks = waves * spark.sparkContext.defaultParallelism
    shuffles = check_job_and_get_key_shuffles(
        spark, job, tmp_path, num_tasks * ROWS_PER_TASK, lambda key: key
    )
    assert shuffles == {(key, num_tasks) for key in keys}


def test_skewed_delivery_and_harvest_keys_use_two_stage_aggregation(spark, tmp_path):
    job = jobs.harvest_delivery_balance
    shuffles = check_job_and_get_key_shuffles(
        spark, job, tmp_path, 600, lambda key: key if key % 3 else 1
    )
    assert {cols for cols, _ in shuffles} >= {
        "id_entrega, _origin",
        "id_cosechas, _origin",
    }


@pytest.mark.parametrize(("common", "hot"), [(1, True), (None, False)])
def test_frequent_key_is_hot_unless_null(spark, common, hot):
    key = when(col("id") % 3 > 0, col("id")).otherwise(common)
    assert skew.has_hot_key(spark.range(600).select(key.alias("key")), "key", 12) is hot


@pytest.mark.parametrize("hot", [False, True])
def test_sum_by_key_skips_null_values_and_null_keys(spark, hot):
    pairs = [(1, 5), (1, None), (2, None), (None, 9), (1, -2), (3, 0)]
    sums = skew.sum_by_key(
        spark.createDataFrame(pairs, "key int, value int"), "key", 3, hot
    )
    assert collect_sorted_rows(sums) == [(1, 3), (2, None), (3, 0)]
