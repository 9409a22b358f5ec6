"""Every job with a reference SQL query must return exactly the same result as that query."""

import re

import pytest
from pyspark.sql.functions import expr

from leafledger.cli import discover_jobs
from leafledger.operators.concurrency import parallel_map
from leafledger.operators.lineage import freeze_partitions, materialize
from leafledger.plain_sql import read_job_sql
from tests.support import assert_matches_sql, get_physical_plan, recorded_plans

JOBS = {name: job for name, job in discover_jobs().items() if read_job_sql(job)}
ORDERED_JOBS = {
    "harvester_ranking",
    "monthly_harvest",
    "yearly_harvest",
    "sales_by_amount",
    "sales_by_date",
}

# Matches Cartesian products, nested loop joins, Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|Sort .*\n.*SinglePartition"
)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(
    spark, medium_folder, odd_folder, empty_folder, name
):
    def check_job(folder):
        result_df = JOBS[name](spark, folder)
        assert_matches_sql(
            result_df, read_job_sql(JOBS[name]), folder, ordered=name in ORDERED_JOBS
        )
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))

    with recorded_plans(spark) as intermediate_plans:
        parallel_map(spark, check_job, [medium_folder, odd_folder, empty_folder])
    assert [
        plan for plan in intermediate_plans if UNSCALABLE_PLAN_PATTERN.search(plan)
    ] == []


def test_unscalable_plans_are_detected(spark):
    df = spark.range(0, 10, numPartitions=2)
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.selectExpr("rank() OVER (ORDER BY -id)"))
    )
    assert UNSCALABLE_PLAN_PATTERN.search(
        get_physical_plan(df.join(df.toDF("other"), expr("id < other")))
    )
    with recorded_plans(spark) as intermediate_plans:
        for truncate_lineage in (materialize, freeze_partitions):
            truncate_lineage(df.selectExpr("rank() OVER (ORDER BY -id) AS place"))
    assert [
        bool(UNSCALABLE_PLAN_PATTERN.search(plan)) for plan in intermediate_plans
    ] == [True, True]


def test_report_prunes_unused_columns(spark, small_folder):
    plan = get_physical_plan(JOBS["production_by_lot"](spark, small_folder))
    assert "ReadSchema: struct<id_lote:bigint,kilos_cosechados:int>" in plan
