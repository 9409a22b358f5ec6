"""Tests for queued and direct inserts. The invalid lines are synthetic test data."""

from collections import Counter
from datetime import date, datetime

import pytest

from leafledger.integrity.audits import dry_run_queue_load
from leafledger.integrity.faults import IntegrityError
from leafledger.plans import half_applied
from leafledger.plans.ingest import apply_queue, replay_rejected
from leafledger.plans.insert import insert, repair_audit_log
from leafledger.plans.journal import (
    added_records,
    get_last_run,
    rejected_lines,
    sale_outcomes,
    sales_load_status,
)
from leafledger.plans.loading import load_tables
from leafledger.plans.statements import apply_statements
from leafledger.plans.upsert import QUARANTINED_DELIVERIES, upsert_deliveries
from leafledger.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERIES,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    QUEUES,
    SALE_QUEUE,
    SALES,
    TASKS,
    WORKERS,
)
from leafledger.sources import Database, Folder, SchemaMismatch
from tests.support import make_df, collect_sorted_rows, stop_before_commit

NOW = datetime(2025, 6, 1, 23, 59, 59)
FUTURE_DATE_MESSAGE = "Error: La fecha de cosecha no puede ser futura."


def apply(database, queue, *lines):
    apply_queue(database, queue, make_df(database.spark, queue, *lines))


def sale_line(line_id, statement_id, amount="10"):
    return line_id, statement_id, NOW, "clerk", None, None, None, amount


def test_invalid_line_rejects_whole_statement_with_reasons(spark, database):
    database.append(HARVESTS, make_df(spark, HARVESTS, (5,)), "first")
    apply(
        database,
        HARVEST_QUEUE,
        (1, 1, NOW, None, None, "2025-06-02", "1"),
        (2, 1, NOW, None, None, "2025-06-01", "2"),
        (3, 2, NOW, 77, None, "2025-06-01", "3 kg"),
        (4, 3, NOW, None, None, "2025-06-01", "4"),
        (4, 3, NOW, None, None, "2025-06-01", "4"),
    )
    assert collect_sorted_rows(database.read(HARVESTS)) == [
        (5, None, None, None, None),
        (6, None, None, date(2025, 6, 1), 4),
    ]
    rejected_df = rejected_lines(database, HARVEST_QUEUE)
    columns = "id_fila", "kilos_cosechados", "reason", "sqlstate", "faults.id_lote"
    assert collect_sorted_rows(rejected_df, *columns) == [
        (1, "1", "future_date", "45000", None),
        (2, "2", "statement_rejected", "40002", None),
        (3, "3 kg", "bad_number", "22018", "unknown_parent"),
    ]
    assert rejected_df.filter("id_fila = 1").first().message == FUTURE_DATE_MESSAGE


@pytest.mark.parametrize("queue", QUEUES, ids=lambda queue: queue.name)
def test_dry_run_matches_actual_load(spark, database, odd_folder, queue):
    source = Folder(spark, odd_folder)
    dry_run_df = dry_run_queue_load(source.read(queue), queue, source)
    load_tables(database, source, queue.target)
    apply_queue(database, queue, source.read(queue), source)
    counts = Counter(line.reason for line in rejected_lines(database, queue).collect())
    counts["accepted"] = (
        database.read(queue.target).count() - source.read(queue.target).count()
    )
    assert dict(collect_sorted_rows(dry_run_df, "verdict", "lines")) == counts


def test_incremental_load_adds_only_new_lines_and_keeps_prior_verdicts(database):
    first_batch = [sale_line(1, 1), sale_line(2, 2, "ten")]
    apply(database, SALE_QUEUE, *first_batch)
    apply(database, SALE_QUEUE, *first_batch, sale_line(3, 2), sale_line(4, 3))
    assert collect_sorted_rows(sales_load_status(database)) == [
        (1, 1, 1, 10, 1, 1),
        (4, 2, 2, 10, 1, 1),
    ]
    assert collect_sorted_rows(rejected_lines(database, SALE_QUEUE), "id_fila") == [
        (2,),
        (3,),
    ]


def test_statement_with_late_invalid_line_is_reported_as_half_applied(database):
    apply(
        database, SALE_QUEUE, sale_line(1, 1), sale_line(2, 2), sale_line(3, 3, "ten")
    )
    apply(
        database, SALE_QUEUE, sale_line(4, 1, "ten"), sale_line(5, 1), sale_line(6, 2)
    )
    schema = "id_fila long, id_envio long, recibido timestamp_ntz, tabla string, nombre string"
    for batch in (
        [(1, 1, "Sol"), (2, 1, "Luna"), (3, 2, "x" * 71)],
        [(4, 1, "x" * 71), (5, 2, "")],
    ):
        lines = [
            (line_id, statement_id, NOW, "cliente", name)
            for line_id, statement_id, name in batch
        ]
        apply_statements(database, database.spark.createDataFrame(lines, schema))
    assert collect_sorted_rows(half_applied.find_in_database(database)) == [
        ("carga_venta", "venta", 1, 1, 2, 4, 1, 2),
        ("insercion", "cliente", 1, 1, 2, 4, 2, 1),
    ]


def test_interrupted_replay_recovers_sales_for_late_delivery_exactly_once(database):
    orphan_lines = [
        (line_id, line_id // 2, NOW, "clerk", 7, None, None, "10") for line_id in (2, 4)
    ]
    apply(
        database,
        SALE_QUEUE,
        *orphan_lines,
        sale_line(3, 1),
        sale_line(5, 2, "ten"),
        sale_line(6, 3)
    )
    apply(database, DELIVERY_QUEUE, (1, 1, NOW, 7))
    with stop_before_commit("/log_auditoria_ventas/"):
        replay_rejected(database, SALE_QUEUE)
    replay_rejected(database, SALE_QUEUE)
    assert get_last_run(database, SALE_QUEUE) == 2

    apply(database, SALE_QUEUE, *orphan_lines, sale_line(7, 1))
    assert collect_sorted_rows(sale_outcomes(database)) == [
        (2, 1, "recovered", 2, 10, 2),
        (3, 1, "recovered", 3, 10, 3),
        (4, 2, "rejected", None, None, None),
        (5, 2, "rejected", None, None, None),
        (6, 3, "loaded", 1, 10, 1),
        (7, 1, "loaded", 4, 10, 4),
    ]
    assert database.read(SALES).count() == database.read(AUDIT_LOG).count() == 4
    assert collect_sorted_rows(
        rejected_lines(database, SALE_QUEUE), "id_fila", "reason"
    ) == [
        (4, "statement_rejected"),
        (5, "bad_number"),
    ]


def test_explicit_key_of_rejected_line_stays_reserved(database):
    apply(database, DELIVERY_QUEUE, (1, 1, NOW, 50, None, "never", "1"))
    apply(database, DELIVERY_QUEUE, (2, 2, NOW, 50), (3, 3, NOW, None), (4, 4, NOW, 7))
    added_df = added_records(database, DELIVERY_QUEUE)
    assert collect_sorted_rows(added_df, "id_fila", "id_entrega") == [(3, 51), (4, 7)]


@pytest.mark.parametrize(
    ("lost_write", "stored"),
    [
        ("/carga_venta_journal/", []),
        ("/venta/", [(0, 0)]),
        ("/log_auditoria_ventas/", [(1, 0)]),
    ],
)
def test_sales_load_recovers_from_crash_before_each_commit(
    spark, database, lost_write, stored
):
    # An old log row that happens to reference the next sale key must not count as its audit row.
    database.append(AUDIT_LOG, make_df(spark, AUDIT_LOG, (9, 1, "INSERT")), "first")
    with stop_before_commit(lost_write):
        apply(database, SALE_QUEUE, sale_line(1, 1))
    assert (
        collect_sorted_rows(sales_load_status(database), "sale_rows", "log_rows")
        == stored
    )

    reopened_db = Database(spark, database.location)
    apply(reopened_db, SALE_QUEUE, sale_line(1, 1))
    assert collect_sorted_rows(reopened_db.read(SALES), "id_ventas", "monto") == [
        (1, 10)
    ]
    assert collect_sorted_rows(reopened_db.read(AUDIT_LOG))[1:] == [
        (10, 1, "INSERT", "clerk", NOW)
    ]


def test_insert_completes_interrupted_load_before_assigning_keys(spark, database):
    with stop_before_commit("/venta/"):
        apply(database, SALE_QUEUE, sale_line(1, 1))
    insert(database, SALES, spark.sql("SELECT 20 AS monto"), user="desk")
    assert collect_sorted_rows(database.read(SALES), "id_ventas", "monto") == [
        (1, 10),
        (2, 20),
    ]
    audit_rows = collect_sorted_rows(
        database.read(AUDIT_LOG), "id_log", "id_venta", "usuario"
    )
    assert audit_rows == [(1, 1, "clerk"), (2, 2, "desk")]


def test_repair_audit_log_is_idempotent(spark, database):
    sales_df = make_df(spark, SALES, (1,), (2,), (3,))
    database.append(
        AUDIT_LOG, make_df(spark, AUDIT_LOG, (4, 1, "INSERT"), (6, 2, "NOTA")), "first"
    )
    added_df = repair_audit_log(database, sales_df, "repair", NOW)
    assert collect_sorted_rows(added_df, "id_log", "id_venta") == [(7, 2), (8, 3)]
    assert repair_audit_log(database, sales_df, "repair", NOW).isEmpty()
    assert database.read(AUDIT_LOG).count() == 4


@pytest.mark.parametrize(
    ("table", "column", "values", "sqlstate"),
    [
        (HARVESTS, "fecha_cosecha date", [date(2025, 6, 1), date(2025, 6, 2)], "45000"),
        (HARVESTS, "kilos_cosechados long", [1, 2**31], "22003"),
        (HARVESTS, "id_lote string", [None, "one"], "22018"),
        (SALES, "id_cliente int", [None, 1], "23503"),
        (WORKERS, "rol string", ["Capataz", "Chofer"], "23514"),
        (WORKERS, "estado string", ["Baja"], "23502"),
        (TASKS, "descripcion string", ["á" * 50, "á" * 51], "22001"),
        (TASKS, "fecha string", ["2025-04"], "22007"),
        (CUSTOMERS, "id_cliente long", [3, 3], "23505"),
    ],
)
def test_insert_with_invalid_row_writes_nothing(
    spark, database, table, column, values, sqlstate
):
    df = spark.createDataFrame([(value,) for value in values], column)
    with pytest.raises(IntegrityError) as exc_info:
        insert(database, table, df, moment=NOW)
    assert exc_info.value.sqlstate == sqlstate
    assert database.loads(table) == database.loads(AUDIT_LOG) == []


def test_insert_preserves_explicit_keys_and_canonicalizes_roles(spark, database):
    rows = (None, "b", "CAPATAZ "), (5, "a", "encargado"), (None, "a", "Capatáz")
    workers_df = make_df(spark, WORKERS, *rows)
    assert collect_sorted_rows(
        insert(database, WORKERS, workers_df), *WORKERS.columns[:3]
    ) == [
        (5, "a", "Encargado"),
        (6, "b", "Capataz"),
        (7, "a", "Capataz"),
    ]
    with pytest.raises(IntegrityError, match="id_personal: duplicate_key"):
        insert(database, WORKERS, workers_df)
    with pytest.raises(SchemaMismatch, match="apodo"):
        insert(database, WORKERS, spark.sql("SELECT 'x' AS apodo"))


def test_insert_with_load_name_is_idempotent_after_crash(spark, database):
    sale_df = spark.sql("SELECT 12345678.5D AS monto")
    with stop_before_commit("/log_auditoria_ventas/"):
        insert(database, SALES, sale_df, load="counter")
    for _ in range(2):
        insert(database, SALES, sale_df, load="counter")
    assert collect_sorted_rows(database.read(SALES), "id_ventas", "monto") == [
        (1, 12345678.5)
    ]
    assert collect_sorted_rows(database.read(AUDIT_LOG), "id_log", "id_venta") == [
        (1, 1)
    ]


def test_insert_accepts_floats_that_fit_target_type(spark, database):
    kilos_df = spark.createDataFrame(
        [(0.0,), (2e9,), (None,), (-50.0,)], "kilos_cosechados double"
    )
    actual = collect_sorted_rows(
        insert(database, HARVESTS, kilos_df), "id_cosechas", "kilos_cosechados"
    )
    assert actual == [(1, 0), (2, 2 * 10**9), (3, None), (4, -50)]
    with pytest.raises(IntegrityError, match="bad_number"):
        insert(
            database, HARVESTS, spark.sql("SELECT double('NaN') AS kilos_cosechados")
        )


def test_added_records_are_found_after_upsert_rewrites_table(spark, database):
    apply(database, DELIVERY_QUEUE, (1, 1, NOW, 50, None, None, "1"))
    upsert_deliveries(
        database, make_df(spark, DELIVERY_QUEUE, (2, 2, NOW, 50, None, None, "2"))
    )
    assert collect_sorted_rows(added_records(database, DELIVERY_QUEUE)) == [
        (1, 50, None, None, 2)
    ]


def test_upsert_is_idempotent_for_deliveries_and_quarantine(spark, database):
    database.append(
        DELIVERIES,
        make_df(spark, DELIVERIES, (1, None, "2025-01-01", 9), (2,)),
        "first",
    )
    lines_df = make_df(
        spark,
        DELIVERY_QUEUE,
        (1, 1, "2025-06-02 00:00:00", 1, None, None, "11"),
        (2, 1, "2025-06-01 00:00:00", 1, None, None, "12"),
        (3, 1, "2025-06-03 00:00:00", 1, None, None, "heavy"),
        (4, 1, NOW, 3, None, None, "13"),
        (5, 1, NOW, None, None, None, "14"),
    )
    expected_rows = [(1, None, None, 11), (2, None, None, None), (3, None, None, 13)]
    for new_key_action in ("inserted", "updated"):
        merged_df = upsert_deliveries(database, lines_df.union(lines_df))
        assert collect_sorted_rows(database.read(DELIVERIES)) == expected_rows
        assert [row[-1] for row in collect_sorted_rows(merged_df)] == [
            "updated",
            "kept",
            new_key_action,
        ]
        quarantined = collect_sorted_rows(
            database.read(QUARANTINED_DELIVERIES), "id_fila", "reason"
        )
        assert quarantined == [(3, "bad_number"), (5, "missing")]
