"""Tests for the integrity and analytics jobs using small synthetic inputs and hand-computed results.

Inputs cover both sides of each rule, including dates just before and on a boundary, ties and nulls.
"""

from datetime import date
from decimal import Decimal

import pytest

from leafledger.analytics import jobs as analytics
from leafledger.integrity import jobs as integrity
from tests.support import INPUTS, collect_sorted_rows, write_input_folder

DAY = "2025-03-01"
_ = None


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the named tables, stringifying dates and decimals and rounding floats to six places."""

    def normalize_value(value):
        if isinstance(value, (date, Decimal)):
            return str(value)
        return round(value, 6) if isinstance(value, float) else value

    def run_job(job, **tables):
        tables_by_name = {table.name: table for table in INPUTS}
        folder = write_input_folder(
            tmp_path, {tables_by_name[name]: rows for name, rows in tables.items()}
        )
        return [
            tuple(map(normalize_value, row))
            for row in collect_sorted_rows(job(spark, folder))
        ]

    return run_job


def test_orphan_rows_are_reported_once_and_null_foreign_keys_are_ignored(run):
    assert run(
        integrity.orphan_rows,
        lote=[(1,)],
        persona=[(1,)],
        cliente=[(1,)],
        cosecha=[(1, 1, 1), (2, 8, 9), (3, _, _)],
        entrega=[(1, 2), (2, 7)],
        venta=[(1, 2, 1), (2, 6, 5)],
        tarea=[(1, 1, 4)],
        carga_tarea=[(1, "2025-01-01 08:00:00", 3, 1)] * 2,
    ) == [
        ("carga_tarea", "id_lote", 1, 3),
        ("cosecha", "id_lote", 2, 8),
        ("cosecha", "id_personal", 2, 9),
        ("entrega", "id_cosecha", 2, 7),
        ("tarea", "id_personal", 1, 4),
        ("venta", "id_cliente", 2, 5),
        ("venta", "id_entrega", 2, 6),
    ]


def test_reconciliation_requires_exactly_one_logged_insert_per_sale(run):
    assert run(
        integrity.audit_log_reconciliation,
        venta=[(key, _, _, _, 10 * key) for key in (1, 2, 3)],
        log_auditoria_ventas=[
            (1, 1, "INSERT"),
            (2, 2, "INSERT", _, "2025-01-02 00:00:00"),
            (3, 2, "INSERT", _, "2025-01-01 09:00:00"),
            (4, 2, "INSERT"),
            (5, 3, "insert"),
            (6, 9, "INSERT"),
            (7, _, "INSERT"),
        ],
    ) == [
        (2, "logged_repeatedly", 3, "2025-01-01 09:00:00", "20.00"),
        (3, "not_logged", 0, _, "30.00"),
        (9, "no_sale", 1, _, _),
    ]


def test_date_order_anomalies_ignore_equal_and_null_dates(run):
    assert run(
        integrity.date_order_anomalies,
        lote=[(1, _, _, _, "2020-03-01")],
        persona=[(5, _, _, "2020-02-29")],
        cosecha=[(1, 1, 5, "2020-02-28"), (2, 1, 5, "2020-03-01"), (3, 1, 5, _)],
        entrega=[(1, 2, "2020-02-20"), (2, 3, "2000-01-01"), (3, 9, "2000-01-01")],
        venta=[(1, 1, _, "2019-02-20"), (2, 1, _, "2020-02-20")],
    ) == [
        ("delivery_before_harvest", 1, 2, 10),
        ("harvest_before_hiring", 1, 5, 1),
        ("harvest_before_planting", 1, 1, 2),
        ("sale_before_delivery", 1, 1, 365),
    ]


def test_duplicate_detection_is_null_safe_and_treats_min_key_as_original(run):
    assert run(
        integrity.double_entered_harvests,
        cosecha=[
            *[(key, 1, 1, DAY, 10) for key in (4, 2, 7)],
            (5, 1, 1, DAY, 11),
            (8,),
            (9,),
        ],
        entrega=[(1, 2), (2, 7), (3, 7)],
    ) == [(4, 2, 3, 10, 0), (7, 2, 3, 10, 2), (9, 8, 2, _, 0)]


def test_audit_delay_uses_first_entry_and_is_late_from_day_31(run):
    assert run(
        integrity.audit_entry_delay,
        venta=[
            (1, _, _, "2025-01-01"),
            (2, _, _, "2025-01-01"),
            (3,),
            (4, _, _, "2025-02-11"),
        ],
        log_auditoria_ventas=[
            (1, 1, "INSERT", "ana", "2025-01-31 23:59:59"),
            (3, 2, "INSERT", "ana", "2025-02-01 00:00:00"),
            (2, 2, "INSERT", "luis", "2025-02-01 00:00:00"),
            (4, 3, "INSERT", _, "2025-02-05 10:00:00"),
            (5, 4, "INSERT", "luis", "2025-02-10 10:00:00"),
        ],
    ) == [
        (_, "2025-02", 1, _, _, 0),
        ("ana", "2025-01", 1, 30.0, 30, 0),
        ("luis", "2025-02", 2, 15.0, 31, 1),
    ]


def test_sale_is_sampled_when_running_total_reaches_sampling_point_exactly(run):
    amounts = ["24999999.99", "0.01", "-5", "49999999.99", "50000000.01"]
    assert run(
        integrity.sales_review_sample,
        venta=[(key, _, _, _, amount) for key, amount in enumerate(amounts, 1)],
        log_auditoria_ventas=[(1, 2, "INSERT"), (2, 2, "INSERT"), (3, 5, "UPDATE")],
    ) == [
        (2, "0.01", "25000000.00", 1, True),
        (5, "50000000.01", "125000000.00", 2, False),
    ]


def test_outliers_exceed_six_deviations_and_skip_zero_deviation_seasons(run):
    peak = [(DAY, kilos) for kilos in (98, 100, 102, 104, 127, 128)]
    off_peak = [("2025-06-01", kilos) for kilos in (50, 50, 50, 5000)]
    harvests = [(key, 1, _, *values) for key, values in enumerate(peak + off_peak, 1)]
    assert run(analytics.harvest_outliers, cosecha=harvests) == [
        (6, 1, True, 128, 103.0, 4.0)
    ]


def test_traceability_keeps_sales_with_unmatched_foreign_keys(run):
    assert run(
        analytics.sale_traceability,
        lote=[(1, "Norte", _, "Oberá")],
        persona=[(1,)],
        cliente=[(1, "Molino")],
        cosecha=[(1, 1, 1, DAY), (2, 9, 1, "2025-03-02")],
        entrega=[(1, 1, "2025-03-03"), (2, 2, "2025-03-04"), (3, 9, "2025-03-05")],
        venta=[(1, 1, 1, "2025-03-09", 5), (2, 2, 1), (3, 3, 1), (4, _, 9)],
    ) == [
        (
            1,
            "2025-03-09",
            "5.00",
            "Molino",
            "2025-03-03",
            1,
            DAY,
            "Norte",
            "Oberá",
            _,
            True,
        ),
        (2, _, _, "Molino", "2025-03-04", 2, "2025-03-02", _, _, _, False),
        (3, _, _, "Molino", "2025-03-05", _, _, _, _, _, False),
        (4, _, _, _, _, _, _, _, _, _, False),
    ]


def test_stock_balance_skips_null_dates_and_weights_and_can_be_negative(run):
    assert run(
        analytics.lot_stock_balance,
        cosecha=[
            (1, 1, _, DAY, 100),
            (2, 1, _, DAY, 50),
            (3, 1, _, _, 999),
            (4, _, _, DAY, 7),
        ],
        entrega=[
            (1, 3, "2025-02-28", 30),
            (2, 1, DAY, 20),
            (3, 2, "2025-03-09", -5),
            (4, 1, "2025-03-10", _),
            (5, 9, "2025-03-11", 1),
        ],
    ) == [
        (1, "2025-02-28", 0, 30, -30),
        (1, DAY, 150, 20, 100),
        (1, "2025-03-09", 0, -5, 105),
    ]


FIVE_HARVESTS = {
    "cosecha": [(key, 1, _, DAY, 100) for key in range(1, 6)],
    "entrega": [
        (1, 1, _, 60),
        (2, 1, _, 30),
        (3, 2, _, 101),
        (4, 3, _, 100),
        (5, 3),
        (6, 4),
    ],
    "venta": [(1, 1, _, _, 10), (2, 1, _, _, 5), (3, 3)],
}


def test_delivery_weight_is_counted_once_across_multiple_sales(run):
    assert run(analytics.harvest_delivery_balance, **FIVE_HARVESTS) == [
        (1, 100, 2, 90, 10, 2, "15.00", "short"),
        (2, 100, 1, 101, -1, 1, _, "over"),
        (3, 100, 2, 100, 0, 0, _, "balanced"),
        (4, 100, 1, _, _, 0, _, "unknown"),
        (5, 100, 0, _, _, 0, _, "undelivered"),
    ]


def test_transport_loss_excludes_harvests_with_missing_delivery_weights(run):
    loss = run(analytics.transport_loss_by_lot, **FIVE_HARVESTS)
    assert loss == [(1, 2025, 2, 200, 191, 9, 0.045)]


def test_ageing_buckets_end_on_days_30_90_and_365(run):
    days = "2026-03-05 2026-01-29 2026-01-28 2025-11-30 2025-11-29 2025-02-28 2025-02-27".split()
    assert run(
        analytics.unsold_delivery_ageing,
        cosecha=[(1, 1)],
        entrega=[
            *[(key, 1, day, 10) for key, day in enumerate(days, 1)],
            (8, 9),
            (9, 1, DAY, 10),
        ],
        venta=[(1, 9)],
    ) == [
        (_, "undated", 1, _, _),
        (1, "31_to_90", 2, 20, "2025-11-30"),
        (1, "91_to_365", 2, 20, "2025-02-28"),
        (1, "over_365", 1, 10, "2025-02-27"),
        (1, "up_to_30", 2, 20, "2026-01-29"),
    ]


def test_price_is_compared_only_with_previous_calendar_month(run):
    sales = [(1, 25), (1, -5), (2, 60), (3, 1), (3, _), (4, 20), (5, 9)]
    deliveries = [
        ("2024-12-31", 10),
        ("2025-01-01", 20),
        ("2025-01-02", 99),
        (DAY, 5),
        (DAY, 0),
    ]
    assert run(
        analytics.monthly_price_per_kilo,
        entrega=[(key, _, *values) for key, values in enumerate(deliveries, 1)],
        venta=[
            (key, delivery_id, _, _, amount)
            for key, (delivery_id, amount) in enumerate(sales)
        ],
    ) == [
        ("2024-12", 1, 10, "20.00", 2.0, _),
        ("2025-01", 1, 20, "60.00", 3.0, 1.5),
        ("2025-03", 1, 5, "20.00", 4.0, _),
    ]


def test_weight_remainder_is_allocated_to_first_positive_sale(run):
    assert run(
        analytics.yield_fact_by_dimensions,
        cosecha=[(1, 1, 7, _, 100)],
        entrega=[(1, 1), (2, 1)],
        venta=[
            (3, 1, 1, DAY, 10),
            (2, 2, 2, DAY, 10),
            (4, 2, 3, DAY, 10),
            (1, 1, 4, DAY, -10),
        ],
    ) == [
        (1, customer_id, 7, 2025, 1, kilos, "10.00")
        for customer_id, kilos in [(1, 33), (2, 34), (3, 33)]
    ]


def test_lead_times_count_each_sale_once_and_use_nearest_rank_percentiles(run):
    sales = [
        (days, 2 if days == 11 else 1, _, date(2025, 3, 1 + days))
        for days in range(1, 12)
    ]
    assert run(
        analytics.lead_times,
        cosecha=[(1, _, _, DAY)],
        entrega=[(1, 1, "2025-03-02"), (2, 1, "2025-03-13")],
        venta=[*sales, (12, 2)],
    ) == [("2025-03", 11, 2.0, 6, 10, 11)]


def test_vip_status_requires_sale_strictly_above_mean(run):
    assert run(
        analytics.vip_customers,
        cliente=[(1, "Molino"), (2, "Secadero")],
        venta=[
            (1, _, 1, DAY, 50),
            (2, _, 1, "2025-06-01", 5),
            (3, _, 1),
            (4, _, 2, DAY, 30),
            (5, _, _, _, 35),
        ],
    ) == [(1, "Molino", 1, "50.00", DAY, 3, "55.00")]


def test_abc_class_ends_when_cumulative_share_reaches_threshold(run):
    sales = [(2, 50), (2, -10), (1, 40), (3, 15), (4, 5), (5, -3), (9, 500)]
    assert run(
        analytics.customer_abc,
        cliente=[(key,) for key in range(1, 6)],
        venta=[
            (key, _, customer_id, _, amount)
            for key, (customer_id, amount) in enumerate(sales)
        ],
    ) == [
        (1, "40.00", 1, 0.4, "A"),
        (2, "40.00", 2, 0.8, "A"),
        (3, "15.00", 3, 0.95, "B"),
        (4, "5.00", 4, 1.0, "C"),
    ]


def test_cohorts_use_first_sale_date_and_calendar_month_offsets(run):
    assert run(
        analytics.customer_cohorts,
        venta=[
            (1, _, 1, "2025-02-01", 10),
            (2, _, 1, "2024-12-31", 5),
            (3, _, 2, "2024-12-01", 7),
            (4, _, 1, "2025-02-28", 1),
            (5, _, 3, "2025-02-02", _),
            (6, _, _, "2020-01-01", 9),
        ],
    ) == [
        ("2024-12", 0, 2, 2, 1.0, "12.00"),
        ("2024-12", 2, 2, 1, 0.5, "11.00"),
        ("2025-02", 0, 1, 1, 1.0, _),
    ]


def test_payment_methods_are_normalized_and_blanks_become_null(run):
    assert run(
        analytics.payment_method_mix,
        venta=[
            (1, _, 1, DAY, 10, "Crédito"),
            (2, _, 1, DAY, _, " CREDITO "),
            (3, _, 2, DAY, 5, "  "),
            (4, _, _, DAY, 1, _),
            (5, _, 3, _, _, "Cheque"),
        ],
    ) == [
        (_, "cheque", 1, _, 1, 1.0),
        (2025, _, 2, "6.00", 1, 0.5),
        (2025, "credito", 2, "10.00", 1, 0.5),
    ]


def test_yield_rounds_half_up_and_is_not_compared_across_missing_years(run):
    harvest_data = [
        (1, 2021, 1),
        (1, 2022, 10),
        (1, 2022, 6),
        (1, 2024, 8),
        (2, 2021, _),
    ]
    assert run(
        analytics.lot_yield_by_year,
        lote=[(1, _, 8), (2, _, 0)],
        cosecha=[
            (n, lot_id, _, f"{year}-05-01", kg)
            for n, (lot_id, year, kg) in enumerate(harvest_data)
        ],
    ) == [
        (1, 2021, 1, "0.13", _, _),
        (1, 2022, 16, "2.00", "0.13", "1.87"),
        (1, 2024, 8, "1.00", _, _),
        (2, 2021, _, "0.00", _, _),
    ]


def test_lots_rank_by_rounded_yield_then_key(run):
    weights = [1000, 1004, 1005, 2000, 9000]
    assert run(
        analytics.top_lots_per_location,
        lote=[
            *[(n, _, 1000, "Oberá") for n in (1, 2, 3)],
            (4, _, 1000, "OBERA "),
            (5, _, 0),
        ],
        cosecha=[(key, key, _, DAY, kilos) for key, kilos in enumerate(weights, 1)],
    ) == [
        ("obera", 2025, 1, 4, 2000, "2.00"),
        ("obera", 2025, 2, 3, 1005, "1.01"),
        ("obera", 2025, 3, 1, 1000, "1.00"),
    ]


def test_rollup_distinguishes_subtotals_from_null_grouping_keys(run):
    assert run(
        analytics.production_rollup,
        lote=[
            (1, _, _, "Oberá, Misiones"),
            (2, _, _, " OBERA ,misiones"),
            (3, _, _, "Virasoro"),
        ],
        cosecha=[
            (1, 1, _, DAY, 10),
            (2, 2, _, DAY, 20),
            (3, 1, _, _, 5),
            (4, 3, _, DAY),
            (5, 9),
        ],
    ) == [
        (0, _, _, _, 4, 3, 35),
        (1, _, _, _, 1, 1, _),
        (1, "misiones", _, _, 3, 2, 35),
        (2, _, "virasoro", _, 1, 1, _),
        (2, "misiones", "obera", _, 3, 2, 35),
        (3, _, "virasoro", 2025, 1, 1, _),
        (3, "misiones", "obera", _, 1, 1, 5),
        (3, "misiones", "obera", 2025, 2, 2, 30),
    ]


def test_monthly_trend_fills_gaps_and_uses_12_month_rolling_window(run):
    harvest_data = [
        ("2024-01-31", 10),
        ("2024-02-01", 5),
        ("2025-01-15", 7),
        ("2025-02-01", _),
    ]
    harvests = [(key, 1, _, *values) for key, values in enumerate(harvest_data)]
    assert run(analytics.lot_monthly_trend, cosecha=harvests) == [
        (1, "2024-01", 10, 10, _),
        (1, "2024-02", 5, 15, _),
        *[(1, f"2024-{month:02d}", 0, 15, _) for month in range(3, 13)],
        (1, "2025-01", 7, 12, 10),
        (1, "2025-02", 0, 7, 5),
    ]


def test_peak_month_is_earliest_maximum_including_months_without_harvests(run):
    harvest_data = [
        ("2024-03-31", 10),
        (DAY, 20),
        ("2025-06-01", 30),
        ("2025-02-28", -10),
    ]
    harvests = [(key, 1, _, *values) for key, values in enumerate(harvest_data)]
    assert run(
        analytics.seasonal_profile, cosecha=[*harvests, (9, 2, _, "2025-01-01", -5)]
    ) == [
        (1, 0, -10, 30, 0, 0, 30, 0, 0, 0, 0, 0, 0, 3, 0.6),
        (2, -5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2, _),
    ]


def test_new_campaign_starts_when_gap_exceeds_seven_days(run):
    assert run(
        analytics.harvest_campaigns,
        cosecha=[
            (4, 1, 1, DAY, 10),
            (3, 1, 1, "2025-03-08", 20),
            (2, 1, 2, "2025-03-08", _),
            (1, 1, _, "2025-03-16", _),
            (5, 1, 1, _, 9),
        ],
    ) == [
        (1, 1, DAY, "2025-03-08", 3, 2, 30, _),
        (1, 2, "2025-03-16", "2025-03-16", 1, 0, _, 8),
    ]


def test_task_lookback_window_includes_days_0_through_90(run):
    days = ["2024-12-31", "2025-04-01", "2025-04-02", "2026-04-01", _]
    assert run(
        analytics.tasks_before_harvest,
        cosecha=[(key, 1, _, day) for key, day in enumerate(days, 1)],
        tarea=[
            (1, 1, _, "Poda", "2025-01-01"),
            (3, 1, _, "Riego", "2025-04-01"),
            (2, 1, _, "Abono", "2025-04-01"),
            (4, 1, _, "Poda", _),
            (5, 2, _, "Poda", "2024-12-01"),
        ],
    ) == [
        (1, _, _, _, 0),
        (2, 3, "Riego", 0, 3),
        (3, 3, "Riego", 1, 2),
        (4, 3, "Riego", 365, 0),
        (5, _, _, _, 0),
    ]


def test_top_harvesters_include_ties_for_tenth_place(run):
    harvest_data = [
        *[(n, 100) for n in range(1, 10)],
        (10, 45),
        (11, 40),
        (11, 5),
        (12, 10),
        (99, 5000),
    ]
    assert run(
        analytics.top_harvesters_per_year,
        persona=[(key,) for key in range(1, 13)],
        cosecha=[
            (key, _, worker_id, DAY, kilos)
            for key, (worker_id, kilos) in enumerate(harvest_data)
        ],
    ) == [
        *[(2025, worker_id, _, 1, 100, 1, 0.1) for worker_id in range(1, 10)],
        *[(2025, worker_id, _, 10, 45, 1, 0.045) for worker_id in (10, 11)],
    ]


def test_workload_counts_distinct_days_and_excludes_future_tasks(run):
    assert run(
        analytics.worker_monthly_workload,
        persona=[(1,)],
        cosecha=[
            (1, 1, 1, "2026-01-31", 10),
            (2, 2, 1, "2026-01-01", 5),
            (3, 1, 9, DAY, 7),
        ],
        tarea=[
            (1, 1, 1, _, "2026-01-31"),
            (2, _, 1, _, "2026-02-28"),
            (3, 1, 1, _, "2026-03-01"),
        ],
    ) == [(1, "2026-01", 2, 1, 2, 2, 15), (1, "2026-02", 0, 1, 1, 0, _)]


def test_tenure_for_leap_day_hire_increments_in_march(run):
    assert run(
        analytics.productivity_by_tenure,
        persona=[(1, _, "COSECHERO ", "2020-02-29"), (2, _, "Peón", "2020-01-01")],
        cosecha=[
            (1, _, 1, "2020-02-28", 99),
            (2, _, 1, "2020-02-29", 10),
            (3, _, 1, "2021-02-28", 15),
            (4, _, 1, "2021-03-01", 40),
            (5, _, 2, "2023-01-01", 7),
            (6, _, 2, "2023-01-01", _),
        ],
    ) == [
        (_, 3, 1, 1, 7, 7.0),
        ("Cosechero", 0, 1, 2, 25, 12.5),
        ("Cosechero", 1, 1, 1, 40, 40.0),
    ]


def test_task_counts_as_activity_for_worker_but_not_lot(run):
    assert run(
        analytics.idle_entities,
        lote=[(1, "Norte"), (2, "Sur")],
        persona=[(1, "Ana"), (2, "Luis"), (3, "Eva")],
        cliente=[(1, "Molino")],
        cosecha=[(1, 1, 1, DAY), (2, 2, 2, "2025-02-28")],
        tarea=[(1, 2, 2, _, "2026-02-28")],
        venta=[(1, _, 1, "2026-03-01"), (2, _, 1, _)],
    ) == [
        ("cliente", 1, "Molino", 2, _),
        ("lote", 2, "Sur", 1, "2025-02-28"),
        ("persona", 3, "Eva", 0, _),
    ]
