"""Check that the SQL views and functions match their DataFrame API equivalents."""

from datetime import date

import pytest

from leafledger.reports import lookups, standard
from leafledger.reports.sql_interface import (
    VIEWS,
    call_sales_listing,
    create_functions,
    create_sales_listing,
    create_views,
)
from leafledger.schema import CUSTOMERS, HARVESTS, LOTS, RECORD_TABLES, SALES, WORKERS
from leafledger.sources import Folder, read_tables
from leafledger.sources.catalog import register_folder
from tests.support import make_df, get_physical_plan, collect_rows, collect_sorted_rows

REPORTS = {
    "vw_produccion_por_lote": (standard.production_by_lot, HARVESTS, LOTS),
    "vw_detalle_cosecha_completo": (standard.harvest_detail, HARVESTS, LOTS, WORKERS),
    "vw_ranking_cosecheros": (standard.harvester_ranking, HARVESTS, WORKERS),
    "vw_resumen_ventas_cliente": (standard.customer_sales_summary, SALES, CUSTOMERS),
    "vw_ventas_vip": (standard.above_average_sales, SALES),
}


@pytest.fixture(scope="module")
def namespace(spark, odd_folder):
    name = register_folder(Folder(spark, odd_folder), *RECORD_TABLES)
    create_views(spark, name)
    create_functions(spark, name)
    return name


@pytest.mark.parametrize("view", VIEWS)
def test_view_matches_dataframe_report(spark, odd_folder, namespace, view):
    build_report, *tables = REPORTS[view]
    expected_df = build_report(*read_tables(spark, odd_folder, *tables))
    actual_df = spark.sql(f"SELECT * FROM {namespace}.{view}")
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_yield_function_matches_dataframe_lookup(spark, odd_folder, namespace):
    actual_df = spark.sql(
        f"""SELECT id_cosechas, {namespace}.fn_calcular_rendimiento(id_cosechas)
            FROM {namespace}.cosecha"""
    )
    expected_df = lookups.harvest_yield(*read_tables(spark, odd_folder, HARVESTS, LOTS))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.drop("overflow")
    )


def test_tenure_function_defaults_to_current_date(spark, odd_folder, namespace):
    actual_df = spark.sql(
        f"""SELECT id_personal, {namespace}.fn_antiguedad_empleado(id_personal), current_date()
            FROM {namespace}.persona"""
    )
    rows = collect_sorted_rows(actual_df)
    today: date = rows[0][-1]
    expected_df = lookups.worker_tenure(Folder(spark, odd_folder).read(WORKERS), today)
    assert [row[:2] for row in rows] == collect_sorted_rows(expected_df)


def test_sales_listing_matches_dataframe_report_and_includes_later_appends(
    spark, database, odd_folder
):
    database.append(SALES, make_df(spark, SALES, (-99,)), "first")
    create_sales_listing(spark, database.namespace)
    database.append(SALES, Folder(spark, odd_folder).read(SALES), "second")
    sales = database.read(SALES)
    for sort_by in ("MÓNTO", "fe\u0301cha"):
        expected_df = standard.list_sales(sales, sort_by).drop("list_position")
        assert collect_rows(call_sales_listing(spark, sort_by)) == collect_rows(
            expected_df
        )
    for sort_by in (None, "monto's"):
        unsorted_df = call_sales_listing(spark, sort_by)
        assert collect_sorted_rows(unsorted_df) == collect_sorted_rows(sales)
        assert "Exchange" not in get_physical_plan(unsorted_df)
