import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from leafledger import session
from leafledger.operators import ranking
from leafledger.operators.lineage import materialize
from leafledger.operators.ranking import rank_descending, number_matching_rows
from leafledger.schema import SALES
from tests.support import make_df, recorded_plans, rows_moved, collect_rows


@pytest.mark.parametrize("count, null_share", [(0, 0), (1, 0), (40, 1), (3000, 0.3)])
def test_rank_descending_matches_global_sort(spark, monkeypatch, count, null_share):
    monkeypatch.setattr(ranking, "_ROWS_WORTH_A_RANGE", 100)
    rng = random.Random(count)
    keys = rng.sample(range(-(2**40), 2**40), count)
    sort_values = {
        key: rng.randint(-5, 5) for key in keys if rng.random() >= null_share
    }
    non_null_rows = [
        (key, None, None, date(1970, 1, 1) + timedelta(value), Decimal(value) / 100)
        for key, value in sort_values.items()
    ]
    null_value_keys = sorted(set(keys) - set(sort_values))
    sales = make_df(spark, SALES, *non_null_rows, *zip(null_value_keys))
    expected = (
        sorted(sort_values, key=lambda key: (-sort_values[key], key)) + null_value_keys
    )
    with session.settings(spark, {"spark.sql.shuffle.partitions": "21"}):
        for column in ("monto", "fecha_venta"):
            ranked_df = rank_descending(sales, column, "id_ventas", "position")
            assert ranked_df.columns == ["position", *sales.columns]
            assert collect_rows(ranked_df, "position", "id_ventas") == list(
                enumerate(expected, 1)
            )


def test_rank_descending_balances_skew_in_one_shuffle_without_materializing(spark):
    count = 300_000
    skewed_df = materialize(
        spark.range(count).withColumn("value", expr("if(id % 3 = 0, id, 7)"))
    )
    with recorded_plans(spark) as materialized_plans, rows_moved(spark) as row_metrics:
        ranked_df = rank_descending(skewed_df, "value", "id", "position")
        partition_bounds_df = ranked_df.groupBy(spark_partition_id()).agg(
            F.min("position"), F.max("position")
        )
        _, starts, ends = zip(*sorted(collect_rows(partition_bounds_df)))
    assert materialized_plans == [] and row_metrics["shuffled"] < 1.01 * count
    assert [*starts, count + 1] == [1, *(end + 1 for end in ends)]
    assert max(end - start for start, end in zip(starts, ends)) < count / 5
    assert collect_rows(ranked_df.filter("id IN (1, 9)"), "position") == [
        (99_997,),
        (99_998,),
    ]


@pytest.mark.parametrize("count, chosen_share", [(0, 0), (1, 1), (500, 0), (3000, 0.6)])
def test_numbers_only_matching_rows_and_preserves_all_rows(
    spark, monkeypatch, count, chosen_share
):
    monkeypatch.setattr(ranking, "_ROWS_WORTH_A_RANGE", 100)
    rng = random.Random(count)
    keys = rng.sample(range(-(2**40), 2**40), count)
    # Exclude the top quarter of the key space so the last range partitions have no matching rows.
    matching_keys = sorted(
        key for key in keys if key < 2**39 and rng.random() < chosen_share
    )
    row_numbers = {key: row_number for row_number, key in enumerate(matching_keys, 1)}
    rows = [(key, key in row_numbers or rng.choice([False, None])) for key in keys]
    rows = spark.createDataFrame(rows, "id long, wanted boolean")
    numbered_rows = collect_rows(
        number_matching_rows(rows, col("wanted"), "id", "place"), "id", "place"
    )
    assert sorted(numbered_rows) == [
        (key, row_numbers.get(key)) for key in sorted(keys)
    ]
