"""Tests on a small sample farm, loaded with plain inserts, against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from leafledger.plans.facts import FACT_INPUTS, yield_fact
from leafledger.plans.insert import insert
from leafledger.reports import lookups, standard
from leafledger.reports.sql_interface import create_functions, create_views
from leafledger.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERIES,
    HARVESTS,
    LOTS,
    SALES,
    WORKERS,
)
from leafledger.sources import Database
from tests.support import make_df, collect_rows, collect_sorted_rows

NOW = datetime(2026, 1, 31, 9, 30)

# Sample data in insertion order. Names don't affect the results, so they are derived from keys.
HECTARES = ["15.5", "20.0", "10.2", "35.0", "12.0"]
HIRE_DATES = ["2010-02-01", "2019-11-15", "2022-04-10", "2021-05-20", "2015-01-10"]
FIRST_HARVESTS = [
    (1, 3, "2024-05-10", 5000),
    (1, 4, "2024-05-11", 4800),
    (2, 3, "2024-06-01", 7200),
    (3, 4, "2024-06-15", 3500),
    (5, 3, "2024-07-05", 4100),
]
LATER_HARVESTS = [
    (1, 3, "2025-01-15", 2500),
    (2, 4, "2025-02-10", 3800),
    (3, 3, "2025-03-05", 6000),
    (4, 4, "2025-04-12", 5500),
    (5, 3, "2025-05-20", 3200),
    (1, 4, "2025-06-15", 1500),
    (2, 3, "2025-07-22", 1200),
    (3, 4, "2025-08-10", 2800),
    (4, 3, "2025-09-05", 4100),
]
SALE_ROWS = [
    (1, 1, "2024-05-20", 1_500_000),
    (2, 2, "2024-05-22", 1_450_000),
    (3, 1, "2024-06-10", 2_100_000),
    (4, 3, "2024-06-25", 1_050_000),
    (5, 5, "2024-07-15", 1_200_000),
]


@pytest.fixture(scope="module")
def farm(spark, tmp_path_factory):
    database = Database(spark, tmp_path_factory.mktemp("farm"), namespace="sample_farm")

    def insert_rows(table, rows, load="first"):
        values_df = make_df(spark, table, *((None, *row) for row in rows)).drop(
            table.key
        )
        insert(database, table, values_df, user="clerk", moment=NOW, load=load)

    insert_rows(LOTS, [(f"lot {key}", area) for key, area in enumerate(HECTARES, 1)])
    insert_rows(
        WORKERS,
        [(f"worker {key}", "Cosechero", day) for key, day in enumerate(HIRE_DATES, 1)],
    )
    insert_rows(CUSTOMERS, [(f"customer {key}",) for key in range(1, 6)])
    insert_rows(HARVESTS, FIRST_HARVESTS)
    insert_rows(DELIVERIES, [(harvest_id,) for harvest_id in range(1, 6)])
    insert_rows(SALES, SALE_ROWS)
    create_views(spark, database.namespace)
    create_functions(spark, database.namespace, NOW.date())
    assert spark.table("sample_farm.vw_detalle_cosecha_completo").count() == 5
    insert_rows(HARVESTS, LATER_HARVESTS, load="later")
    return database


def test_production_excludes_lots_without_harvests(farm):
    report_df = standard.production_by_lot(
        farm.read(HARVESTS, ["first"]), farm.read(LOTS)
    )
    totals = dict(collect_rows(report_df, "nombre_lote", "total_kilos_historico"))
    assert totals == {"lot 1": 9800, "lot 2": 7200, "lot 3": 3500, "lot 5": 4100}


def test_views_include_harvests_inserted_after_view_creation(spark, farm):
    production_df = spark.table("sample_farm.vw_produccion_por_lote").orderBy(
        "nombre_lote"
    )
    assert [row[-1] for row in production_df.collect()] == [
        13800,
        12200,
        12300,
        9600,
        7300,
    ]
    ranking_df = spark.sql("SELECT * FROM sample_farm.vw_ranking_cosecheros")
    assert collect_rows(ranking_df) == [("worker 3", 33300, 8), ("worker 4", 21900, 6)]


def test_sales_reports(farm):
    sales = farm.read(SALES)
    assert collect_sorted_rows(standard.above_average_sales(sales), "id_ventas") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(
        standard.customer_sales_summary(sales, farm.read(CUSTOMERS))
    ) == [
        ("customer 1", 2, 3_600_000),
        ("customer 2", 1, 1_450_000),
        ("customer 3", 1, 1_050_000),
        ("customer 5", 1, 1_200_000),
    ]


@pytest.mark.parametrize(
    ("argument", "keys"),
    [
        ("monto", [3, 1, 2, 5, 4]),
        ("MÓNTO", [3, 1, 2, 5, 4]),
        ("Fecha", [5, 4, 3, 2, 1]),
    ],
)
def test_list_sales_orders_by_requested_sort_key(farm, argument, keys):
    listing_df = standard.list_sales(farm.read(SALES), argument)
    assert collect_rows(listing_df, "list_position", "id_ventas") == list(
        enumerate(keys, 1)
    )


@pytest.mark.parametrize("argument", ["otro", "", " monto", None])
def test_list_sales_returns_all_rows_unsorted_for_unknown_sort_key(farm, argument):
    listing_df = standard.list_sales(farm.read(SALES), argument)
    assert (listing_df.columns, listing_df.count()) == (SALES.columns, 5)


def test_monthly_and_yearly_harvest_reports(farm):
    harvests = farm.read(HARVESTS)
    later_totals = [(day[:7], kilos) for _, _, day, kilos in LATER_HARVESTS]
    first_totals = [("2024-05", 9800), ("2024-06", 10700), ("2024-07", 4100)]
    assert (
        collect_rows(standard.monthly_harvest(harvests)) == first_totals + later_totals
    )
    assert collect_rows(standard.yearly_harvest(harvests)) == [
        (2024, 24600),
        (2025, 30600),
    ]


def test_yield_per_harvest(spark, farm):
    expected = "322.58 309.68 360.00 343.14 341.67 161.29 190.00 588.24 157.14 266.67 96.77 60.00"
    expected = list(
        enumerate(map(Decimal, f"{expected} 274.51 117.14 0.00".split()), 1)
    )
    keys_df = spark.range(1, 16).toDF("id_cosechas")
    yield_df = lookups.harvest_yield(farm.read(HARVESTS), farm.read(LOTS), keys_df)
    assert collect_sorted_rows(yield_df, "id_cosechas", "rendimiento") == expected
    sql_df = spark.sql(
        "SELECT id, sample_farm.fn_calcular_rendimiento(id) FROM range(1, 16)"
    )
    assert collect_sorted_rows(sql_df) == expected


def test_tenure_per_worker(spark, farm):
    expected_years = [15, 6, 3, 4, 11]
    workers = farm.read(WORKERS)
    assert collect_sorted_rows(lookups.worker_tenure(workers, NOW.date())) == list(
        enumerate(expected_years, 1)
    )
    sql_df = spark.sql(
        """SELECT nombre_completo, sample_farm.fn_antiguedad_empleado(id_personal)
           FROM sample_farm.persona"""
    )
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        standard.tenure_report(workers, NOW.date())
    )


def test_sql_functions_accept_literals_and_nulls(spark, farm):
    sql_df = spark.sql(
        """SELECT sample_farm.fn_calcular_rendimiento(3), sample_farm.fn_calcular_rendimiento(NULL),
                  sample_farm.fn_antiguedad_empleado(1), sample_farm.fn_antiguedad_empleado(99)"""
    )
    assert collect_rows(sql_df) == [(360, 0, 15, None)]


def test_audit_log_has_one_entry_per_sale(farm):
    expected = [(key, key, "INSERT", "clerk", NOW) for key in range(1, 6)]
    assert collect_sorted_rows(farm.read(AUDIT_LOG)) == expected


def test_yield_fact(farm):
    assert collect_rows(yield_fact(*map(farm.read, FACT_INPUTS))) == [
        (1, 1, 1, 3, date(2024, 5, 20), 9800, 2_950_000, Decimal("632.26")),
        (2, 2, 1, 3, date(2024, 6, 10), 7200, 2_100_000, Decimal("360.00")),
        (3, 3, 3, 4, date(2024, 6, 25), 3500, 1_050_000, Decimal("343.14")),
        (4, 5, 5, 3, date(2024, 7, 15), 4100, 1_200_000, Decimal("341.67")),
    ]
