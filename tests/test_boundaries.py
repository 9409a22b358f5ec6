"""Boundary value tests with hand-computed expected results.

The invalid queue lines are synthetic test data.
"""

from datetime import date, timedelta

import pytest

from leafledger.analytics import jobs as analytics
from leafledger.defaults import AS_OF
from leafledger.integrity import jobs as integrity
from leafledger.models import jobs as models
from leafledger.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    SALE_QUEUE,
    SALES,
)
from tests.support import collect_sorted_rows, write_input_folder

SENT_AT = "2025-06-01 23:59:59"
DAY = date(2025, 3, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, tables, *columns: collect_sorted_rows(
        job(spark, write_input_folder(tmp_path, tables)), *columns
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    amounts = ["79.99", "0.01", "15.00", "5.00", "-1.00"]
    sales = [
        (key, None, max(key, 1), None, amount) for key, amount in enumerate(amounts)
    ]
    tables = {SALES: sales, CUSTOMERS: [(key,) for key in range(5)]}
    actual = run(
        analytics.customer_abc, tables, "id_cliente", "cumulative_share", "abc_class"
    )
    assert actual == [(1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")]


def test_age_bands_end_on_days_30_90_and_365(run):
    ages = [-1, 30, 31, 90, 91, 365, 366]
    tables = {DELIVERIES: [(age, None, AS_OF - timedelta(age), age) for age in ages]}
    actual = dict(run(analytics.unsold_delivery_ageing, tables, "age_band", "kilos"))
    assert actual == {
        "up_to_30": 29,
        "31_to_90": 121,
        "91_to_365": 456,
        "over_365": 366,
    }


def test_campaigns_split_on_gaps_over_7_days(run):
    harvests = [(day, 1, None, DAY + timedelta(day), 1) for day in (0, 7, 15)]
    campaigns = run(analytics.harvest_campaigns, {HARVESTS: harvests})
    days = [
        [(value - DAY).days for value in row if isinstance(value, date)]
        for row in campaigns
    ]
    assert days == [[0, 7], [15, 15]]


def test_lead_time_percentiles_use_nearest_rank(run):
    tables = {
        HARVESTS: [(1, None, None, DAY)],
        DELIVERIES: [(1, 1, DAY + timedelta(2)), (2, 1, DAY - timedelta(8))],
        SALES: [
            (day, 1 + (day == 1), None, DAY + timedelta(day)) for day in range(1, 11)
        ],
    }
    assert run(analytics.lead_times, tables) == [("2025-03", 10, 1.0, 5, 9, 10)]


def test_sampling_point_on_boundary_selects_sale_ending_there(run):
    amounts = ["25000000.00", "49999999.99", "-5.00", "50000000.01", "0.01"]
    tables = {
        SALES: [(key, None, None, None, amount) for key, amount in enumerate(amounts)],
        AUDIT_LOG: [(1, 0, "INSERT"), (2, 0, "INSERT"), (3, 3, "insert")],
    }
    columns = "id_ventas", "running_amount", "hits", "logged"
    actual = run(integrity.sales_review_sample, tables, *columns)
    assert actual == [(0, 25_000_000, 1, True), (3, 125_000_000, 2, False)]


def test_allocation_remainder_goes_to_first_sale_regardless_of_sign(run):
    tables = {
        HARVESTS: [(1, 1, None, None, 100), (2, 2, None, None, -100)],
        DELIVERIES: [(1, 1), (2, 2)],
        SALES: [(key, 1 + key // 3, key, None, "0.07") for key in range(6)],
    }
    actual = run(
        analytics.yield_fact_by_dimensions, tables, "id_cliente", "kilos_allocated"
    )
    assert actual == list(enumerate([34, 33, 33, -34, -33, -33]))


def test_future_harvests_flags_only_dates_after_submission_day(run):
    dates = ["2025-06-01", " 2025-06-02 ", "2025-06-31", None]
    lines = [(key, 1, SENT_AT, None, None, day) for key, day in enumerate(dates)]
    columns = "id_fila", "days_ahead", "statement_lines"
    assert run(integrity.future_harvests, {HARVEST_QUEUE: lines * 2}, *columns) == [
        (1, 1, 4)
    ]


def test_resent_line_is_not_a_duplicate_key(run):
    rows = [
        (1, 1, 5),
        (1, 1, 5),
        (2, 1, 6),
        (3, 1, 6),
        (4, 2, 7),
        (5, 2, None),
        (6, 2, None),
    ]
    lines = [
        (line_id, statement_id, SENT_AT, key) for line_id, statement_id, key in rows
    ]
    actual = run(
        integrity.duplicate_keys, {DELIVERY_QUEUE: lines, DELIVERIES: [(7,), (8,)]}
    )
    assert actual == [(6, False, 2, 1, 2), (7, True, 1, 1, 4)]


def test_type_violations_at_type_limits(run):
    kilos = ["2147483647", "2147483648", "-2147483648", "1.0"]
    amounts = ["99999999.994", "99999999.995", "5."]
    tables = {
        HARVEST_QUEUE: [
            (key, 1, SENT_AT, None, None, None, text) for key, text in enumerate(kilos)
        ],
        SALE_QUEUE: [
            (key, 1, SENT_AT, "🌱" * (49 + key), None, None, None, text)
            for key, text in enumerate(amounts)
        ],
    }
    assert run(
        integrity.type_violations, tables, "column_name", "id_fila", "reason"
    ) == [
        ("kilos_cosechados", 1, "out_of_range"),
        ("kilos_cosechados", 3, "bad_number"),
        ("monto", 1, "out_of_range"),
        ("monto", 2, "bad_number"),
        ("usuario", 2, "too_long"),
    ]


def test_harvester_skill_controls_for_lot_effect(run):
    # Worker 2 harvests twice as much on either lot, but worker 1 mostly works the high-yield lot.
    rows = [(1, 1, 400)] * 3 + [(1, 2, 800), (2, 1, 100)] + [(2, 2, 200)] * 3
    harvests = [
        (key, lot, worker, DAY, kilos) for key, (lot, worker, kilos) in enumerate(rows)
    ]
    skills = run(
        models.adjusted_harvester_ranking, {HARVESTS: harvests}, "id_personal", "skill"
    )
    assert dict(skills) == pytest.approx({1: 0.5**0.5, 2: 2**0.5}, rel=1e-5)
