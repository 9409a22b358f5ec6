from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from leafledger.functions.dates import completed_years, time_bucket, truncate_to_seconds
from leafledger.functions.measures import exact_mean, kilos_per_hectare
from leafledger.functions.parsing import parse
from leafledger.functions.text import (
    canonicalize,
    fold_case_and_accents,
    fold_text,
    normalize_text,
)
from leafledger.schema import AMOUNT_TYPE, DATE_TYPE, KILOS_TYPE, ROLES
from tests import odd_farm


def evaluate(spark, expression, schema, inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_maps(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_case_and_accent_folding_matches_python_implementation(spark):
    texts = [
        f"A{chr(code)}z" for code in [*range(1, 0x530), *range(0x1E00, 0x2000), 0x10400]
    ]
    assert evaluate(spark, fold_case_and_accents("text"), "text string", texts) == list(
        map(fold_text, texts)
    )


def test_normalize_text_preserves_inner_spaces_and_symbols(spark):
    cases = {" Río  AÑIL ": "rio  anil", "Nº 2ª\t": "nº 2ª\t", " \u0301 ": None}
    assert_maps(
        spark, normalize_text("text"), "text string", cases | {"": None, None: None}
    )


def test_role_matching_ignores_trailing_but_not_leading_spaces(spark):
    cases = {
        "CAPATÁZ  ": "Capataz",
        "cose\u0301chero": "Cosechero",
        " Capataz": None,
        None: None,
    }
    assert_maps(
        spark, canonicalize("text", ROLES), "text string", cases | {"Capataz\t": None}
    )


@pytest.mark.parametrize(
    ("kind", "good", "values", "bad"),
    [
        (
            DATE_TYPE,
            odd_farm.GOOD_DATES,
            "2025-01-01 2019-06-30 2024-02-29",
            odd_farm.BAD_DATES,
        ),
        (
            KILOS_TYPE,
            odd_farm.GOOD_KILOS,
            "6497 12 0 7 2147483647 -2147483648",
            odd_farm.BAD_KILOS,
        ),
        (
            AMOUNT_TYPE,
            odd_farm.GOOD_AMOUNTS,
            "10.00 7.50 -0.01 0.00 99999999.99 60000000.00",
            odd_farm.BAD_AMOUNTS,
        ),
    ],
)
def test_parsing_is_strict(spark, kind, good, values, bad):
    cases = dict(zip(good, values.split(), strict=True)) | dict.fromkeys([*bad, None])
    assert_maps(spark, parse(col("text"), kind).cast("string"), "text string", cases)


def test_completed_years_increments_on_anniversary(spark):
    cases = {
        (date(2020, 2, 29), date(2021, 2, 28)): 0,
        (date(2020, 2, 29), date(2021, 3, 1)): 1,
        (date(2019, 12, 31), date(2020, 1, 1)): 0,
        (date(2019, 5, 5), date(2020, 5, 5)): 1,
        (date(2023, 6, 1), date(2021, 1, 1)): -2,
        (None, date(2021, 1, 1)): None,
    }
    assert_maps(spark, completed_years("start", "end"), "start date, end date", cases)


def test_timestamps_in_session_dst_gap_are_not_shifted(spark):
    in_dst_gap = datetime(2025, 3, 9, 2, 30, 5)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59)
    cases = {ts.replace(microsecond=999_999): ts for ts in (in_dst_gap, before_epoch)}
    assert_maps(spark, truncate_to_seconds(col("at")), "at timestamp_ntz", cases)
    buckets = {ts: (ts - datetime.min) // timedelta(minutes=1) for ts in cases}
    assert_maps(spark, time_bucket(col("at"), 60), "at timestamp_ntz", buckets)


def test_yield_is_rounded_once_and_zero_without_area(spark):
    cases = {
        (23, Decimal("40")): Decimal("0.58"),
        (-41, Decimal("40")): Decimal("-1.03"),
        # The exact quotient is 0.9949999999995, just below the rounding midpoint.
        (99_499_998, Decimal("99999997.99")): Decimal("0.99"),
        (None, Decimal("40")): None,
        (None, Decimal("0")): 0,
        (5, Decimal("-1")): 0,
        (5, None): 0,
    }
    assert_maps(
        spark, kilos_per_hectare("kilos"), "kilos long, hectareas decimal(10,2)", cases
    )


@pytest.mark.parametrize("sign", [1, -1])
def test_exact_mean_rounds_half_away_from_zero(spark, sign):
    amounts = [sign * Decimal("0.01")] + [Decimal(0)] * 31
    expected = (sum(amounts) / 32).quantize(Decimal("0.000001"), ROUND_HALF_UP)
    assert evaluate(spark, exact_mean("x"), "x decimal(10,2)", [*amounts, None]) == [
        expected
    ]


def test_exact_mean_avoids_floating_point_error(spark):
    max_amount = Decimal("99999999.99")
    amounts_df = spark.range(0, 3_000_000, numPartitions=1).select(
        lit(max_amount).alias("x")
    )
    assert amounts_df.agg(exact_mean("x")).first()[0] == max_amount
