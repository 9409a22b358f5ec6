"""Test helpers for building small tables and comparing results against reference SQL."""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from leafledger.schema import ARRIVALS, INPUT_TABLES, QUEUES, TYPED_LINES, Queue, Table
from leafledger.sources.filesystem import FileSystem

INPUTS = (*INPUT_TABLES, *QUEUES, TYPED_LINES, ARRIVALS)


def to_arrow_table(table: Table | Queue, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the given table's schema.

    Dates, timestamps and amounts may be passed as strings. Short rows are padded with nulls.
    """
    schema = to_arrow_schema(table.schema)
    columns = [
        [
            None if index >= len(row) or row[index] is None else str(row[index])
            for row in rows
        ]
        for index in range(len(schema))
    ]
    string_table = pa.table(
        [pa.array(column, pa.string()) for column in columns], schema.names
    )
    return string_table.cast(schema)


def make_df(spark: SparkSession, table: Table | Queue, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, list(rows)), table.schema)


def add_parquet_file(
    folder: Path | str, table: Table | Queue, rows: list[tuple]
) -> Path:
    """Atomically add a Parquet file to an input table, so streams never read a partial file."""
    table_dir = Path(folder) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(to_arrow_table(table, rows), table_dir / "_writing")
    return (table_dir / "_writing").rename(path)


def write_input_folder(folder: Path, tables: dict[Table | Queue, list[tuple]]) -> str:
    """Write the given rows to an input folder, creating all other tables and queues empty."""
    for table in INPUTS:
        add_parquet_file(folder, table, tables.get(table, []))
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(collect_rows(df, *columns), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After an action, it includes AQE's changes."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write and checkpoint in the block, on any thread."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def record_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    with (
        patch.object(DataFrameWriter, "parquet", record_write),
        patch.object(dataframe_cls, "checkpoint", record_checkpoint),
    ):
        yield plans


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of rows ``read`` from files and ``shuffled`` in the block, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setJobGroup(job_group, "measured work")
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    # In a long session, skipped stages are the first to be evicted from the status store.
    stage_ids = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    for stage in map(jvm_sc.statusStore().lastStageAttempt, stage_ids):
        totals.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stop_before_commit(
    path_part: str, error: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Crash the enclosed job between writing and committing to a path containing ``path_part``."""
    original_rename = FileSystem.rename

    def rename_or_crash(fs: FileSystem, src: str, dst: str) -> None:
        if path_part in dst:
            raise SimulatedCrash(dst)
        original_rename(fs, src, dst)

    with patch.object(FileSystem, "rename", rename_or_crash), pytest.raises(
        error, match=path_part
    ):
        yield


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that column names, types and values match the result of the SQL query.

    Doubles are compared with a tolerance because summation order may differ.
    """
    expected = run_sql(sql, folder)
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, folder
    for actual_row, expected_row in zip(
        _to_tuples(actual, ordered), _to_tuples(expected, ordered)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row} in {folder}"


def _to_tuples(table: pa.Table, ordered: bool) -> list[tuple]:
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
