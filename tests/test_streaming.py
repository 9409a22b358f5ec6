"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import math
import os
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from leafledger.plain_sql import read_job_sql
from leafledger.schema import (
    AUDIT_LOG,
    DELIVERY_QUEUE,
    HARVEST_QUEUE,
    HARVESTS,
    SALE_QUEUE,
    SALES,
)
from leafledger.sources import Folder
from leafledger.streaming import jobs
from leafledger.streaming.copies import (
    LineHistory,
    line_number_range,
    select_loads_to_merge,
)
from leafledger.streaming.harvests import HarvestValidator, MonthlyHarvest
from leafledger.streaming.matching import join_sales_to_deliveries
from leafledger.streaming.upserts import UpsertingStream
from tests.odd_farm import generate_edge_case_farm
from tests.support import (
    INPUTS,
    add_parquet_file,
    assert_matches_sql,
    make_df,
    collect_rows,
    collect_sorted_rows,
    stop_before_commit,
    write_input_folder,
)

STREAMED_INPUTS = {
    jobs.stream_harvest_gate: [HARVEST_QUEUE],
    jobs.stream_monthly_harvest: [HARVESTS],
    jobs.stream_production_by_lot: [HARVESTS],
    jobs.stream_customer_summary: [SALE_QUEUE],
    jobs.stream_vip_sales: [SALE_QUEUE],
    jobs.stream_sale_delivery_match: [SALE_QUEUE, DELIVERY_QUEUE],
    jobs.stream_audit_sessions: [AUDIT_LOG],
}


def delete_checkpoint_commit(stream_dir, batch_id):
    """Delete a batch's commit files to simulate a crash between the sink write and the commit."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (stream_dir / "checkpoint" / "commits" / name).unlink()


@pytest.mark.parametrize("job", STREAMED_INPUTS, ids=lambda job: job.__name__)
def test_out_of_order_input_with_failed_and_replayed_batches(
    spark, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(UpsertingStream, "compact_after", 2)
    monkeypatch.setattr(LineHistory, "compact_after", 1)
    tables = generate_edge_case_farm(seed=2)
    stream_dir = tmp_path / "stream"
    streamed_tables = {table: tables.pop(table) for table in STREAMED_INPUTS[job]}
    folder = write_input_folder(tmp_path / "input", tables)
    for rows in streamed_tables.values():
        random.Random(1).shuffle(rows)

    for batch_id in range(3):
        for table, rows in streamed_tables.items():
            add_parquet_file(folder, table, rows[batch_id::3])
        if batch_id == 1:
            with stop_before_commit("batch-0000000001", StreamingQueryException):
                job(spark, folder, stream_dir)
        job(spark, folder, stream_dir)
    delete_checkpoint_commit(stream_dir, 2)
    assert_matches_sql(job(spark, folder, stream_dir), read_job_sql(job), folder)


def test_long_history_reads_few_files_and_still_deduplicates_oldest_row(
    spark, tmp_path
):
    def make_batch(*row_ids):
        return spark.range(1).selectExpr(
            f"explode(array{(*row_ids, 0)}::array<long>) AS id_fila"
        )

    history = LineHistory(
        spark, str(tmp_path), make_batch(1).schema.toNullable(), line_number_range()
    )
    history.compact_after = 3
    history.admit(make_batch(10**7), "first")
    for row_id in range(1, 12):
        assert collect_rows(
            history.admit(make_batch(row_id, row_id), f"batch-{row_id}")
        ) == [(row_id,)]
    history_df = history.before("next", history.ranges_of(make_batch(12)))
    assert collect_sorted_rows(history_df) == [(row_id,) for row_id in range(12)]
    assert len(history_df.inputFiles()) <= 4


def test_size_tiered_compaction_has_logarithmic_write_amplification():
    rng = random.Random(1)
    sizes = {}
    total_written = 0
    for batch_id in range(5000):
        if len(sizes) > LineHistory.compact_after and (
            load_ids := select_loads_to_merge(sizes)
        ):
            sizes[f"merged-{batch_id}"] = sum(map(sizes.pop, load_ids))
            total_written += sizes[f"merged-{batch_id}"]
        sizes[f"batch-{batch_id}"] = rng.randint(50, 150)
        assert len(sizes) <= 16
    assert total_written < sum(sizes.values()) * math.log2(5000)


def test_stored_batches_compact_by_size_without_duplicates_after_crash(spark, tmp_path):
    def make_batch(batch_id):
        ids_df = spark.range(batch_id * 1000, (batch_id + 1) * 1000, numPartitions=1)
        return ids_df.selectExpr("id AS id_fila", "md5(string(id)) AS content")

    history = LineHistory(
        spark, str(tmp_path), make_batch(0).schema.toNullable(), line_number_range()
    )
    history.compact_after = 2
    for batch_id in range(32):
        if batch_id == 3:
            with stop_before_commit("_replaced"):
                history.admit(make_batch(batch_id), f"batch-{batch_id}")
        assert history.admit(make_batch(batch_id), f"batch-{batch_id}").count() == 1000
    history_df = history.before("next", [0])
    live_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in history_df.inputFiles()
    )
    # Rewriting the whole range every second batch would cause 9x write amplification.
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 5 * live_bytes
    )
    assert history_df.count() == 32_000


def test_each_sale_is_audited_once_across_restarts(spark, tmp_path):
    sales = generate_edge_case_farm(seed=2)[SALES]
    stream_dir = tmp_path / "stream"
    folder = write_input_folder(tmp_path / "input", {SALES: sales[::2]})
    jobs.stream_sales_audit(spark, folder, stream_dir, user="clerk")
    delete_checkpoint_commit(stream_dir, 0)
    add_parquet_file(folder, SALES, sales[1::2])
    audit_rows = collect_sorted_rows(
        jobs.stream_sales_audit(spark, folder, stream_dir, user="clerk")
    )
    assert [row[:3] for row in audit_rows] == [
        (sale[0], "INSERT", "clerk") for sale in sales
    ]
    assert {row[3].microsecond for row in audit_rows} == {0}


@pytest.mark.parametrize(
    ("job", "tables"), [*STREAMED_INPUTS.items(), (jobs.stream_sales_audit, [SALES])]
)
def test_empty_stream_returns_no_rows(spark, tmp_path, job, tables):
    for table in INPUTS:
        if table in tables:
            (tmp_path / f"{table.name}.parquet").mkdir()
        else:
            add_parquet_file(tmp_path, table, [])
    assert collect_rows(job(spark, str(tmp_path))) == []


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    folder = write_input_folder(tmp_path / "input", {HARVESTS: [(1,)]})
    jobs.stream_monthly_harvest(spark, folder, tmp_path / "stream")
    os.utime(add_parquet_file(folder, HARVESTS, [(2,)]), (10**9, 10**9))
    monthly_df = jobs.stream_monthly_harvest(spark, folder, tmp_path / "stream")
    assert collect_rows(monthly_df) == [(None, 2, None)]


@pytest.mark.parametrize(
    ("job", "second_write"),
    [
        (jobs.stream_harvest_gate, "/staging/"),
        (jobs.stream_customer_summary, "/table/v000001/batch"),
        (jobs.stream_sale_delivery_match, "/pairs/"),
    ],
)
def test_recovers_from_partially_written_batch(
    spark, odd_folder, tmp_path, job, second_write
):
    with stop_before_commit(second_write, StreamingQueryException):
        job(spark, odd_folder, tmp_path)
    assert_matches_sql(job(spark, odd_folder, tmp_path), read_job_sql(job), odd_folder)


def test_validator_quarantines_invalid_rows_with_raw_values(spark, tmp_path):
    # The invalid row is synthetic test data.
    sent_at = "2025-06-01 08:00:00"
    rows = [
        (1, 1, sent_at, None, None, " 2025-06-02", "9 kg"),
        (2, 1, sent_at, None, None, None, "9"),
    ]
    source = Folder(
        spark, write_input_folder(tmp_path / "input", {HARVEST_QUEUE: rows})
    )
    validator = HarvestValidator(spark, tmp_path / "stream")
    validator.start(source.stream(HARVEST_QUEUE), source).awaitTermination()
    assert collect_rows(validator.staging.read(), "id_fila", "kilos_cosechados") == [
        (2, 9)
    ]
    quarantined = collect_rows(
        validator.quarantine.read(),
        "verdict",
        "raw_fecha_cosecha",
        "raw_kilos_cosechados",
    )
    assert quarantined == [("future_date", " 2025-06-02", "9 kg")]


def test_late_event_merges_two_sessions(spark, tmp_path):
    def event_time(minutes, microseconds=0):
        return datetime(2025, 3, 9, 1, 45) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def ingest_and_get_sessions(*timestamps):
        add_parquet_file(
            tmp_path / "input",
            AUDIT_LOG,
            [(1, 1, "INSERT", "ana", ts) for ts in timestamps],
        )
        sessions_df = jobs.stream_audit_sessions(
            spark, tmp_path / "input", tmp_path / "stream"
        )
        return collect_sorted_rows(sessions_df, "first_entry", "last_entry", "entries")

    after_gap = event_time(90, microseconds=1)
    assert ingest_and_get_sessions(event_time(0), event_time(60), after_gap) == [
        (t, t, 1) for t in (event_time(0), event_time(60), after_gap)
    ]
    assert ingest_and_get_sessions(event_time(30), event_time(-5)) == [
        (event_time(-5), event_time(60), 4),
        (after_gap, after_gap, 1),
    ]


def test_sale_delivery_join_tolerance_is_inclusive(spark):
    base_time = datetime(2025, 3, 20)
    tolerance = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    offsets = [
        -tolerance - epsilon,
        -tolerance,
        timedelta(0),
        tolerance,
        tolerance + epsilon,
    ]
    sales = make_df(
        spark,
        SALE_QUEUE,
        *((n, 1, base_time + d, None, 7) for n, d in enumerate(offsets)),
    )
    deliveries = make_df(
        spark, DELIVERY_QUEUE, (1, 1, base_time, 7), (2, 1, base_time, 8)
    )
    matches = collect_sorted_rows(
        join_sales_to_deliveries(sales, deliveries, tolerance),
        "sale_line",
        "sale_came_first",
    )
    assert matches == [(1, True), (2, False), (3, False)]


def test_initial_alert_threshold_persists_across_restarts(spark, tmp_path):
    folder = write_input_folder(
        tmp_path / "input", {SALES: [(1, None, None, None, "10")]}
    )
    jobs.stream_vip_sales(spark, folder, tmp_path / "stream")
    add_parquet_file(folder, SALES, [(2, None, None, None, "1000")])
    add_parquet_file(
        folder,
        SALE_QUEUE,
        [(1, 1, "2025-06-01 08:00:00", None, None, None, None, "10.005")],
    )
    alerts = jobs.stream_vip_sales(spark, folder, tmp_path / "stream")
    assert collect_rows(alerts, "id_fila", "threshold") == [(1, 10)]


def test_processing_time_trigger_keeps_running_and_preserves_session_conf(
    spark, tmp_path
):
    folder = write_input_folder(tmp_path / "input", {})
    original_conf = spark.conf.getAll
    monthly_stream = MonthlyHarvest(
        spark, tmp_path / "stream", interval="100 milliseconds"
    )
    query = monthly_stream.start(Folder(spark, folder).stream(HARVESTS))
    try:
        for key in (1, 2):
            add_parquet_file(folder, HARVESTS, [(key, None, None, "2016-01-05", 5)])
            query.processAllAvailable()
            assert collect_rows(monthly_stream.read()) == [("2016-01", key, 5 * key)]
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
