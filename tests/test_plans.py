"""Tests for loading, migration, backfill, report publishing and the full pipeline."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from leafledger.defaults import AS_OF
from leafledger.plans import facts, jobs, loading
from leafledger.plans.backfill import list_backfill_loads, generate_seasonal_harvests
from leafledger.plans.migration import (
    LEGACY_NAMES,
    QUARANTINED_WORKERS,
    get_legacy_table,
    migrate,
)
from leafledger.plans.publishing import (
    REPORT_MEASURES,
    read_published_report,
    update_monthly_report,
)
from leafledger.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    INPUT_TABLES,
    LOTS,
    RECORD_TABLES,
    SALE_QUEUE,
    SALES,
    TABLES,
    WORKERS,
    YIELD_FACT,
)
from leafledger.session import settings
from leafledger.sources import Database, Folder
from tests.support import (
    add_parquet_file,
    make_df,
    collect_rows,
    collect_sorted_rows,
    stop_before_commit,
    write_input_folder,
)


def test_load_is_idempotent_and_preserves_rows(spark, database, odd_folder):
    source = Folder(spark, odd_folder)
    for _ in range(2):
        loading.load_database(database, source)
    catalog_tables = spark.catalog.listTables(database.namespace)
    names = {table.name for table in catalog_tables if not table.isTemporary}
    assert names == {table.name for table in TABLES}
    for table in INPUT_TABLES:
        stored_df = spark.table(database.name_of(table))
        assert stored_df.schema == table.schema
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(source.read(table))
    with pytest.raises(ValueError, match="already holds"):
        loading.load_renumbered(database, source)


def test_renumbering_preserves_values_and_relationships(spark, database, odd_folder):
    source = Folder(spark, odd_folder)
    loading.load_renumbered(database, source)
    source_rows = {
        table: collect_sorted_rows(source.read(table)) for table in RECORD_TABLES
    }
    key_maps = {
        table: {row[0]: n for n, row in enumerate(source_rows[table], 1)}
        for table in source_rows
    }
    for table in RECORD_TABLES:
        key_tables = [table, *(field.parent for field in table.values)]
        assert collect_sorted_rows(database.read(table)) == [
            tuple(
                key_maps[key_table].get(value) if key_table else value
                for key_table, value in zip(key_tables, row)
            )
            for row in source_rows[table]
        ]


def test_migration_resumes_after_interruptions_and_is_idempotent(spark, database):
    workers = [(1, "a", "capatáz "), (2, "b", " Capataz"), (3, "c", None)]
    for table in LEGACY_NAMES:
        rows = workers if table == WORKERS else [(1,), (2,)]
        database.append(get_legacy_table(table), make_df(spark, table, *rows), "first")
    for failure_path in ("/entrega", "/persona_quarantine/", "/persona/v000002"):
        with stop_before_commit(failure_path):
            migrate(database)
    for _ in range(2):
        migrated_df = jobs.migrate_database(spark, database.location)
        assert collect_sorted_rows(migrated_df) == [(1, "a", "Capataz", None, None)]
        quarantined_rows = collect_sorted_rows(
            database.read(QUARANTINED_WORKERS), "id_personal", "rol", "reason"
        )
        assert quarantined_rows == [(2, " Capataz", "unknown"), (3, None, "missing")]
    for table in LEGACY_NAMES:
        assert not spark.catalog.tableExists(database.name_of(get_legacy_table(table)))
        assert spark.table(database.name_of(table)).count() == (
            1 if table == WORKERS else 2
        )


def test_migration_raises_when_tables_are_missing(database):
    with pytest.raises(ValueError, match="lotes and lote"):
        migrate(database)


@pytest.mark.parametrize(
    "lot_count", [3, 30], ids=["most lots touched", "few lots touched"]
)
def test_fact_refresh_preserves_keys_deduplicates_harvests_and_is_idempotent(
    spark, database, lot_count
):
    lots = make_df(spark, LOTS, *((key + 1, None, "2") for key in range(lot_count)))
    harvests = make_df(
        spark, HARVESTS, *((key, key, None, None, 100) for key in (1, 2, 3))
    )
    deliveries = make_df(spark, DELIVERIES, (1, 1), (2, 2), (3, 3), (4, 3))
    existing_sales = make_df(spark, SALES, (1, 2, None, None, 5), (2, 3, None, None, 5))
    new_sales = make_df(spark, SALES, (3, 1, None, None, 7), (4, 4, None, None, 7))
    parent_dfs = deliveries, harvests, lots
    database.replace(YIELD_FACT, facts.yield_fact(existing_sales, *parent_dfs))
    for expected_action in ("inserted", "updated"):
        merged_df = facts.refresh_yield_fact(
            database, new_sales, existing_sales.union(new_sales), *parent_dfs
        )
        columns = (
            "id_hecho",
            "id_lote",
            "action",
            "total_kilos_cosechados",
            "total_monto_venta",
        )
        expected = [
            (1, 2, "kept", 100, 5),
            (2, 3, "updated", 100, 12),
            (3, 1, expected_action, 100, 7),
        ]
        assert collect_sorted_rows(merged_df, *columns) == expected


def test_backfill_is_seasonal_evenly_distributed_and_deterministic(spark):
    lots = make_df(spark, LOTS, *((key * 3,) for key in range(-5, 95)))
    roles = ["Cosechero", "cosechero", "Cosechero", "Capataz", None]
    workers = make_df(
        spark, WORKERS, *((key, None, role) for key, role in enumerate(roles))
    )
    history = collect_sorted_rows(
        generate_seasonal_harvests(lots, workers, AS_OF, seed=42, after_key=7)
    )

    months = [date(2016 + offset // 12, offset % 12 + 1, 1) for offset in range(122)]
    lot_months = [(lot * 3, month) for month in months for lot in range(-5, 95)]
    assert [(key, (lot, day)) for key, lot, _, day, _ in history] == list(
        enumerate(lot_months, 8)
    )
    peak_kilos = [kilos for *_, day, kilos in history if day.month in (3, 4, 5)]
    off_peak_kilos = [kilos for *_, day, kilos in history if day.month not in (3, 4, 5)]
    assert 6000 <= min(peak_kilos) < 6010 and 7990 < max(peak_kilos) <= 7999
    assert 2500 <= min(off_peak_kilos) < 2510 and 3990 < max(off_peak_kilos) <= 3999
    assert Counter(row[2] for row in history) == pytest.approx(
        {0: 6100, 2: 6100}, rel=0.05
    )

    repartitioned_dfs = lots.repartition(3), workers.repartition(2)
    assert (
        collect_sorted_rows(
            generate_seasonal_harvests(*repartitioned_dfs, AS_OF, seed=42, after_key=7)
        )
        == history
    )
    assert (
        collect_sorted_rows(
            generate_seasonal_harvests(*repartitioned_dfs, AS_OF, seed=43, after_key=7)
        )
        != history
    )


@pytest.mark.parametrize(
    ("as_of", "rows"), [(date(2015, 6, 30), []), (date(2016, 1, 1), [(1, None)])]
)
def test_backfill_handles_start_date_boundary_and_no_harvesters(spark, as_of, rows):
    backfill_df = generate_seasonal_harvests(
        make_df(spark, LOTS, (9,)), make_df(spark, WORKERS), as_of, seed=1
    )
    assert collect_rows(backfill_df, "id_cosechas", "id_personal") == rows


def test_backfill_appends_once_after_max_existing_key(spark, database, tmp_path):
    folder = write_input_folder(
        tmp_path / "input", {LOTS: [(1,), (2,)], HARVESTS: [(2**33, 1)]}
    )
    for _ in range(2):
        backfill_df = jobs.seasonal_backfill(spark, folder, database.location)
        assert collect_sorted_rows(backfill_df, "id_cosechas") == [
            (2**33 + n,) for n in range(1, 245)
        ]
        assert database.read(HARVESTS).count() == 245


def test_incremental_backfill_adds_only_missing_lot_months(spark, database, tmp_path):
    folder = write_input_folder(tmp_path / "input", {LOTS: [(2,)]})

    def run_backfill(month, seed=42):
        as_of = date(2016, month, 9)
        backfill_df = jobs.seasonal_backfill(
            spark, folder, database.location, as_of, seed
        )
        return [
            (key, lot, day.month)
            for key, lot, _, day, _ in collect_sorted_rows(backfill_df)
        ]

    initial_rows = [(1, 2, 1), (2, 2, 2)]
    assert run_backfill(2) == initial_rows
    add_parquet_file(folder, LOTS, [(1,)])
    for _ in range(2):
        assert run_backfill(3) == [
            *initial_rows,
            (3, 1, 1),
            (4, 1, 2),
            (5, 1, 3),
            (6, 2, 3),
        ]
    assert len(list_backfill_loads(database)) == 2
    with pytest.raises(ValueError, match="another seed"):
        run_backfill(4, seed=7)


def test_rejects_input_files_added_after_initial_load(spark, database, tmp_path):
    source = Folder(spark, write_input_folder(tmp_path / "input", {LOTS: [(1,)]}))
    loading.load_tables(database, source, LOTS)
    add_parquet_file(source.path, LOTS, [(2,)])
    with pytest.raises(ValueError, match="lote.parquet have changed"):
        jobs.full_run(spark, source.path, database.location)


def test_published_files_are_sorted_and_overwritten_on_rerun(
    spark, small_folder, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        first_summary = collect_sorted_rows(
            jobs.publish_reports(spark, small_folder, str(tmp_path))
        )
        with stop_before_commit(f"{tmp_path.name}/yearly_harvest"):
            jobs.publish_reports(spark, small_folder, str(tmp_path))
        assert (
            read_published_report(spark, str(tmp_path), "yearly_harvest").count()
            == first_summary[-1][1]
        )
        assert (
            collect_sorted_rows(
                jobs.publish_reports(spark, small_folder, str(tmp_path))
            )
            == first_summary
        )
    assert {path.name for path in tmp_path.glob("[!_]*")} == set(REPORT_MEASURES)
    for report, row_count, _ in first_summary:
        assert spark.read.parquet(str(tmp_path / report)).count() == row_count
        assert pq.read_table(tmp_path / report).num_rows == row_count

    def read_values_in_file_order(report, column):
        files = sorted((tmp_path / report).rglob("*.parquet"))
        assert len(files) > 1
        values = [
            value for file in files for value in pq.read_table(file)[column].to_pylist()
        ]
        return [value for value in values if value is not None]

    for report, column, descending in [
        ("sales_by_amount", "list_position", False),
        ("harvester_ranking", "kilos_totales", True),
        ("monthly_harvest", "mes", False),
        ("yearly_harvest", "anio", False),
    ]:
        values = read_values_in_file_order(report, column)
        assert values == sorted(values, reverse=descending)


def test_monthly_report_processes_each_load_once(spark, database):
    database.append(
        HARVESTS, make_df(spark, HARVESTS, (1, None, None, "2016-03-09", 5)), "first"
    )
    update_monthly_report(database)
    database.append(
        HARVESTS, make_df(spark, HARVESTS, (2, None, None, "2016-03-01", 2)), "late"
    )
    for _ in range(2):
        assert collect_rows(update_monthly_report(database)) == [("2016-03", 1, 5, 7)]


def test_full_run_steps_read_upstream_output_and_reruns_are_incremental(
    spark, tmp_path
):
    sent_at = "2025-06-01 08:00:00"
    folder = write_input_folder(
        tmp_path / "input",
        {
            LOTS: [(4, "Alto", "2.00")],
            CUSTOMERS: [(8, "Sol")],
            HARVEST_QUEUE: [(1, 1, sent_at, 4, None, "2025-05-01", "100")],
            DELIVERY_QUEUE: [(1, 1, sent_at, 70, 1, "2025-05-02", "99")],
            SALE_QUEUE: [(1, 1, sent_at, "clerk", 70, 8, "2025-05-03", "10")],
        },
    )
    database = Database(spark, tmp_path / "database")
    summary = collect_rows(jobs.full_run(spark, folder, database.location))
    assert {name: metrics for name, *metrics in summary} == {
        "lote": [1, 0, 4],
        "persona": [0, 0, None],
        "cliente": [1, 0, 8],
        "cosecha": [0, 123, 123],
        "entrega": [0, 1, 70],
        "venta": [0, 1, 1],
        "tarea": [0, 0, None],
        "log_auditoria_ventas": [0, 1, 1],
        "hecho_rendimiento": [0, 1, 1],
    }
    assert collect_rows(database.read(YIELD_FACT)) == [
        (1, 4, 8, None, date(2025, 5, 3), 100, 10, 50)
    ]

    add_parquet_file(
        folder, SALE_QUEUE, [(2, 2, sent_at, "clerk", 70, 8, "2025-05-04", "5")]
    )
    jobs.full_run(spark, folder, database.location)
    assert collect_rows(database.read(YIELD_FACT)) == [
        (1, 4, 8, None, date(2025, 5, 3), 100, 15, 50)
    ]
    assert database.read(HARVESTS).count() == 123
    view_df = spark.table(f"{database.namespace}.vw_resumen_ventas_cliente")
    assert collect_rows(view_df) == [("Sol", 2, 15)]

    backfilled_harvest = database.read(HARVESTS).filter("id_cosechas = 2").first()
    add_parquet_file(
        folder, DELIVERY_QUEUE, [(2, 2, sent_at, 71, 2, "2025-05-02", "99")]
    )
    add_parquet_file(
        folder, SALE_QUEUE, [(3, 3, sent_at, "clerk", 71, 8, "2025-05-05", "1")]
    )
    jobs.full_run(spark, folder, database.location)
    [fact] = collect_rows(database.read(YIELD_FACT))
    assert fact[5:7] == (100 + backfilled_harvest.kilos_cosechados, 16)
    assert collect_rows(jobs.yield_fact(spark, folder, database.location)) == [fact]


def test_repeatedly_interrupted_full_run_matches_uninterrupted_run(
    spark, odd_folder, tmp_path
):
    baseline_db = Database(spark, tmp_path / "smooth")
    interrupted_db = Database(spark, tmp_path / "bumpy")
    summary = jobs.full_run(spark, odd_folder, baseline_db.location)
    rows_added = dict(collect_rows(summary, "table_name", "rows_added"))
    assert rows_added[SALES.name] == rows_added[AUDIT_LOG.name] > 0
    for failure_path in (
        "/venta/v000001/initial",
        "/entrega/v000001/queue",
        "/log_auditoria_ventas/v000001/queue",
        "/seasonal-backfill",
        "/reports/yearly_harvest",
    ):
        with stop_before_commit(failure_path):
            jobs.full_run(spark, odd_folder, interrupted_db.location)
    jobs.full_run(spark, odd_folder, interrupted_db.location)

    for table in TABLES:
        rows = collect_sorted_rows(baseline_db.read(table))
        assert collect_sorted_rows(interrupted_db.read(table)) == rows
        assert len({row[0] for row in rows}) == len(rows)
        if table != YIELD_FACT:
            assert set(collect_rows(Folder(spark, odd_folder).read(table))) <= set(rows)
    assert {path.name for path in (tmp_path / "bumpy/reports").glob("[!_]*")} == {
        *REPORT_MEASURES
    }
