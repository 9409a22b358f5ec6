"""Tests for insert statements, load validation and table audits, with hand-computed results.

The invalid rows are synthetic test data.
"""

from datetime import date, datetime

import pytest

from leafledger.integrity.jobs import audit_database
from leafledger.plans import jobs
from leafledger.plans.quarantine import get_quarantine_table
from leafledger.plans.statements import StatementRejectedError, insert_statement
from leafledger.schema import (
    AUDIT_LOG,
    CUSTOMERS,
    DELIVERIES,
    HARVESTS,
    LOTS,
    RECORD_TABLES,
    SALES,
    TASKS,
    TYPED_LINES,
    WORKERS,
    YIELD_FACT,
)
from tests.support import (
    make_df,
    collect_sorted_rows,
    stop_before_commit,
    write_input_folder,
)

SENT_AT = datetime(2025, 6, 1, 23, 59, 59)


def make_typed_line(line_id, statement_id, table_name, **values):
    values |= {
        "id_fila": line_id,
        "id_envio": statement_id,
        "recibido": SENT_AT,
        "tabla": table_name,
    }
    return tuple(values.get(name) for name in TYPED_LINES.columns)


# Each case is (input line, expected SQLSTATE, expected primary key).
CASES = [
    (make_typed_line(1, 1, "venta", id_cliente=51, usuario="ana"), "00000", 1),
    (make_typed_line(2, 2, "venta", id_cliente=50), "23000", None),
    (make_typed_line(3, 3, "venta", usuario="u" * 51, id_cliente=50), "22001", None),
    (make_typed_line(4, 1, "ventas"), "42S02", None),
    (make_typed_line(5, 4, "cliente", id_cliente=50), "22001", None),
    (make_typed_line(6, 4, "cliente", nombre="🌱" * 71), "22001", None),
    (make_typed_line(7, 4, "cliente", id_cliente=7), "22001", None),
    (
        make_typed_line(8, 5, "cliente", nombre="🌱" * 70, descripcion="x" * 99),
        "00000",
        51,
    ),
    (make_typed_line(9, 5, "cliente", id_cliente=3), "00000", 3),
    (make_typed_line(10, 6, "cliente", id_cliente=50), "23000", None),
    (make_typed_line(11, 7, "cliente", id_cliente=7), "23000", None),
    (make_typed_line(12, 8, "persona", rol="CAPATÁZ "), "00000", 1),
    (make_typed_line(13, 9, "persona", rol="Chofer"), "01000", None),
    (make_typed_line(14, 10, "persona"), "23000", None),
    (make_typed_line(15, 11, "persona", rol="Capataz" + " " * 44), "22001", None),
    (
        make_typed_line(16, 12, "cosecha", fecha_cosecha="2025-06-02", id_lote=9),
        "45000",
        None,
    ),
    (
        make_typed_line(
            17, 13, "cosecha", fecha_cosecha="2025-06-01", id_lote=1, id_personal=1
        ),
        "00000",
        1,
    ),
    (make_typed_line(18, 14, "lote", nombre_lote="a" * 30), "00000", 1),
    (
        make_typed_line(19, 15, "log_auditoria_ventas", id_log=20, accion="a" * 21),
        "22001",
        None,
    ),
    (make_typed_line(20, 16, "log_auditoria_ventas", id_venta=99), "00000", 21),
    (make_typed_line(21, 17, "hecho_rendimiento", id_lote=1, id_cliente=3), "00000", 1),
]


def test_statements_are_atomic_across_interruptions(spark, database, tmp_path):
    lines = [case[0] for case in CASES]
    folder = write_input_folder(
        tmp_path / "input", {CUSTOMERS: [(7,)], TYPED_LINES: lines + lines[:9]}
    )
    with stop_before_commit("/log_auditoria_ventas/v000001/venta"):
        jobs.insert_all_or_nothing(spark, folder, database.location)
    outcomes_df = jobs.insert_all_or_nothing(spark, folder, database.location)

    assert collect_sorted_rows(outcomes_df) == [
        (line[0], line[3], *expected) for line, *expected in CASES
    ]
    assert collect_sorted_rows(database.read(CUSTOMERS), "id_cliente") == [
        (3,),
        (7,),
        (51,),
    ]
    assert collect_sorted_rows(database.read(WORKERS), "rol") == [("Capataz",)]
    assert collect_sorted_rows(database.read(SALES), "id_ventas", "id_cliente") == [
        (1, 51)
    ]
    audit_rows = collect_sorted_rows(database.read(AUDIT_LOG))
    assert audit_rows == [(21, 99, None, None, None), (22, 1, "INSERT", "ana", SENT_AT)]
    assert audit_database(spark, database.location).collect() == []


def test_rejected_statement_raises_with_sqlstate(spark, database):
    invalid_df = make_df(
        spark,
        TYPED_LINES,
        make_typed_line(1, 1, "persona", rol="Capataz"),
        make_typed_line(2, 1, "persona"),
    )
    with pytest.raises(StatementRejectedError, match="23000"):
        insert_statement(database, invalid_df)
    assert database.read(WORKERS).isEmpty()
    valid_df = spark.sql("SELECT 3 AS id_fila, 2 AS id_envio, 'lote' AS tabla")
    assert collect_sorted_rows(insert_statement(database, valid_df)) == [
        (3, "lote", "00000", 1)
    ]


def test_quarantine_cascades_and_reports_root_cause_row(spark, database, tmp_path):
    future_harvest = (5, 9, 1, date(2026, 3, 1))
    tables = {
        LOTS: [(1, "a" * 30), (2, "a" * 31)],
        WORKERS: [(1, None, "capata\u0301z "), (2, None, None), (3, None, "x" * 51)],
        CUSTOMERS: [(1, "a" * 71)],
        HARVESTS: [
            (1, 1, 1, "2026-02-28"),
            (2, 2, 2),
            (3, None, 2),
            (4, 2, 9),
            future_harvest,
        ],
        DELIVERIES: [(1, 1), (2, 2), (3, None)],
        SALES: [(1, 1), (2, 2, 1), (3, 3, 1)],
        TASKS: [(1, 1, 1, "", "2030-01-01")],
    }
    folder = write_input_folder(tmp_path / "input", tables)
    quarantined_rows = collect_sorted_rows(
        jobs.quarantine_cascade(spark, folder, database.location)
    )
    assert quarantined_rows == [
        ("cliente", 1, "too_long", "cliente", 1),
        ("cosecha", 2, "parent_refused", "lote", 2),
        ("cosecha", 3, "parent_refused", "persona", 2),
        ("cosecha", 4, "missing_parent", "cosecha", 4),
        ("cosecha", 5, "future_date", "cosecha", 5),
        ("entrega", 2, "parent_refused", "lote", 2),
        ("lote", 2, "too_long", "lote", 2),
        ("persona", 2, "bad_role", "persona", 2),
        ("persona", 3, "too_long", "persona", 3),
        ("venta", 2, "parent_refused", "lote", 2),
        ("venta", 3, "parent_refused", "cliente", 1),
    ]
    for table in RECORD_TABLES:
        keys = [key for (key,) in collect_sorted_rows(database.read(table), table.key)]
        keys += [key for name, key, *_ in quarantined_rows if name == table.name]
        assert sorted(keys) == [row[0] for row in tables[table]]
    assert collect_sorted_rows(database.read(WORKERS), "rol") == [("Capataz",)]
    assert (
        collect_sorted_rows(database.read(get_quarantine_table(HARVESTS)))[-1][:4]
        == future_harvest
    )


def test_audit_reports_exactly_the_injected_violations(spark, database):
    long_name = "é" * 31
    injected_rows = {
        LOTS: [(1, long_name), (1, long_name), (2, long_name[1:]), (None,), (None,)],
        WORKERS: [(5, None, "r" * 51)],
        YIELD_FACT: [(1, 1, None, 5), (2, 3, 4, 6), (3, 3)],
    }
    for table, rows in injected_rows.items():
        database.append(table, make_df(spark, table, *rows), "unchecked")
    assert collect_sorted_rows(audit_database(spark, database.location)) == [
        ("hecho_rendimiento", "id_cliente", "missing_parent", "4", 1),
        ("hecho_rendimiento", "id_lote", "missing_parent", "3", 2),
        ("hecho_rendimiento", "id_personal", "missing_parent", "6", 1),
        ("lote", "id_lote", "null_key", None, 2),
        ("lote", "id_lote", "repeated_key", "1", 2),
        ("lote", "nombre_lote", "too_long", long_name, 2),
        ("persona", "rol", "too_long", "r" * 51, 1),
    ]


@pytest.mark.parametrize("job", [jobs.insert_all_or_nothing, jobs.quarantine_cascade])
def test_empty_input_returns_no_rows(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_quarantine_rejects_rerun_with_different_as_of_date(spark, tmp_path):
    folder = write_input_folder(
        tmp_path / "input", {HARVESTS: [(1, None, None, "2024-01-01")]}
    )
    location = str(tmp_path / "database")
    initial_as_of = date(2020, 1, 1)
    assert jobs.quarantine_cascade(spark, folder, location, initial_as_of).count() == 1
    with pytest.raises(ValueError, match="another day.*2020-01-01"):
        jobs.quarantine_cascade(spark, folder, location, date(2026, 2, 28))
