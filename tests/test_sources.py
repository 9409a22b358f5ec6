import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leafledger.schema import AUDIT_LOG, CUSTOMERS, SALES, TASKS
from leafledger.sources import Database, Folder, SchemaMismatch, StoredOrInput
from leafledger.sources.csv_files import export_csv, import_csv
from tests.support import (
    make_df,
    collect_sorted_rows,
    stop_before_commit,
    write_input_folder,
)


@pytest.mark.parametrize(
    "columns",
    [
        {"id_cliente": [1]},
        {"id_cliente": ["1"], "nombre": ["a"]},
        {"id_cliente": [1], "nombre": ["a"], "extra": [0]},
    ],
    ids=["missing column", "other type", "extra column"],
)
def test_rejects_input_with_schema_mismatch(spark, tmp_path, columns):
    pq.write_table(pa.table(columns), tmp_path / "cliente.parquet")
    with pytest.raises(SchemaMismatch, match="cliente"):
        Folder(spark, tmp_path).verify(CUSTOMERS)


def test_append_is_idempotent_even_after_table_overwrite(spark, database):
    for _ in range(2):
        database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (1, "old")), "first")
    snapshot_df = database.read(CUSTOMERS)
    database.replace(CUSTOMERS, make_df(spark, CUSTOMERS, (1, "new")))
    database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (1, "old")), "first")
    assert collect_sorted_rows(spark.table(database.name_of(CUSTOMERS))) == [(1, "new")]
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]


def test_interrupted_write_leaves_table_unchanged(spark, database):
    database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (1, "a")), "first")
    with stop_before_commit("second"):
        database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (2, "b")), "second")
    with stop_before_commit("v000002"):
        database.replace(CUSTOMERS, make_df(spark, CUSTOMERS, (3, "c")))
    assert collect_sorted_rows(Database(spark, database.location).read(CUSTOMERS)) == [
        (1, "a")
    ]


def test_load_is_not_committed_when_validation_fails(spark, database):
    def reject_rows(df):
        raise ValueError(f"refused {df.count()} row")

    with pytest.raises(ValueError, match="refused 1 row"):
        database.append(
            CUSTOMERS, make_df(spark, CUSTOMERS, (1, "a")), "first", check=reject_rows
        )
    assert database.loads(CUSTOMERS) == []


@pytest.mark.parametrize("load", ["_hidden", "day=1", "../other", "a*", ""])
def test_rejects_load_names_unsafe_in_spark_paths(spark, database, load):
    with pytest.raises(ValueError, match="cannot name a load"):
        database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (1, "a")), load)


def test_database_location_supports_spaces_and_quotes(spark, tmp_path):
    database = Database(spark, tmp_path / "the farm's books")
    for key in (1, 2):
        database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (key, "a")), f"load-{key}")
        assert spark.table(database.name_of(CUSTOMERS)).count() == key


def test_stored_tables_take_precedence_over_input(spark, database, tmp_path):
    folder = Folder(spark, write_input_folder(tmp_path, {CUSTOMERS: [(1, "in")]}))
    source = StoredOrInput(database, folder)
    assert collect_sorted_rows(source.read(CUSTOMERS)) == [(1, "in")]
    database.append(CUSTOMERS, make_df(spark, CUSTOMERS, (2, "stored")), "first")
    assert collect_sorted_rows(source.read(CUSTOMERS)) == [(2, "stored")]


def test_csv_round_trips_arbitrary_text_and_matches_stdlib_reader(spark, tmp_path):
    # Synthetic descriptions built from characters that CSV writers and readers often mishandle.
    rng, alphabet = random.Random(1), '"",\\\n\r\t aN#\'é🌱\x00\ufeff\u2028'
    texts = [None, "", " ", "NULL", "\\N", '""', "x" * 30_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    rows = [(key, None, -1, text, "0001-01-01") for key, text in enumerate(texts)]
    tasks = make_df(spark, TASKS, *rows)
    export_csv(tasks, TASKS, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        import_csv(spark, TASKS, str(tmp_path / "csv"))
    ) == collect_sorted_rows(tasks)

    parsed_texts = {}
    for path in Path(tmp_path / "csv").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            parsed_texts |= {
                int(row["id_tarea"]): row["descripcion"] for row in csv.DictReader(file)
            }
    assert parsed_texts == {key: text or "" for key, text in enumerate(texts)}


@pytest.mark.parametrize("table", [SALES, AUDIT_LOG], ids=lambda table: table.name)
def test_csv_round_trips_decimals_and_timestamps(spark, odd_folder, tmp_path, table):
    df = Folder(spark, odd_folder).read(table)
    export_csv(df, table, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        import_csv(spark, table, str(tmp_path / "csv"))
    ) == collect_sorted_rows(df)


# Synthetic records that are deliberately malformed.
@pytest.mark.parametrize(
    "record",
    ["1,2,3,a", "1,2,3,a,2025-01-01,6", "x,2,3,a,2025-01-01", "1,2,3,a,2025-02-30"],
)
def test_import_csv_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "tasks.csv").write_text(f"{','.join(TASKS.columns)}\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        import_csv(spark, TASKS, str(tmp_path)).collect()
