"""Streams that are interrupted and restarted must produce the same tables as a batch build."""

import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanewise.ingest.loader import ingest_folder
from lanewise.sources import schemas
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming import bronze, gold, silver
from lanewise.streaming.increments import HISTORY_SETTING, file_stream
from tests.awkward import csv_bytes
from tests.builders import (
    HOUR,
    MONDAY,
    make_arrow_table,
    batch,
    make_df,
    make_reading,
    records,
    sources,
    collect_sorted,
    utc,
)
from tests.comparison import assert_same_rows


class Inbox:
    """A file stream source directory that is read one file per micro-batch."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self._folder, self._schema = folder, schema
        self.stream = file_stream(spark, folder, schema, files_per_increment=1)

    def deliver(self, rows: pa.Table | list, days_old: int = 0) -> None:
        table = (
            rows if isinstance(rows, pa.Table) else make_arrow_table(rows, self._schema)
        )
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(table, path)
        backdate_file(path, days_old)


def backdate_file(path: Path, days: int) -> None:
    os.utime(path, (time.time() - days * 86_400,) * 2)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "records", schemas.RECORDS)


def split_randomly_in_half(table: pa.Table) -> list[pa.Table]:
    shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
    return [table.take(shuffled_indices[::2]), table.take(shuffled_indices[1::2])]


@pytest.fixture
def run_with_a_stop(stop_before):
    def interrupt_and_restart(start_query, table: str) -> None:
        stop_before(table)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return interrupt_and_restart


@pytest.mark.parametrize(
    ("stream", "options", "table", "statement"),
    [
        (
            gold.stream_facts,
            {"daily_tables": ["daily_total"]},
            "daily_total",
            "daily_total",
        ),
        (gold.stream_latest_readings, {}, "latest_readings", "stream_latest_reading"),
        (gold.stream_error_alerts, {}, "error_alerts", "stream_error_alerts"),
    ],
)
def test_gold_streams_resume_after_interruption(
    spark,
    warehouse,
    inbox,
    awkward_data,
    awkward_sql,
    run_with_a_stop,
    stream,
    options,
    table,
    statement,
):
    def start_query():
        return stream(
            Warehouse(spark, warehouse.root),
            inbox.stream,
            awkward_data.ledger,
            **options,
        )

    first_half, second_half = split_randomly_in_half(awkward_sql["raw_records"])
    inbox.deliver(first_half)
    start_query().awaitTermination()
    inbox.deliver(second_half)
    run_with_a_stop(start_query, f"gold/{table}")

    expected = awkward_sql[statement]
    assert_same_rows(
        getattr(warehouse, table).read().select(*expected.column_names), expected
    )


def test_alert_is_retracted_when_later_records_lower_error_rate(
    spark, warehouse, inbox
):
    ledger_df = make_df(spark, [batch("b")], schemas.LEDGER)
    inbox.deliver(records("b", [make_reading(flow_error=1)] * 3 + [make_reading()] * 9))
    gold.stream_error_alerts(warehouse, inbox.stream, ledger_df).awaitTermination()
    assert collect_sorted(
        warehouse.error_alerts.read(), "hour(window_start)", "bad_share"
    ) == [(hour, 0.25) for hour in (0, 6, 12, 18)]
    inbox.deliver(records("b", [make_reading(MONDAY + 6 * HOUR)], first_row=20))
    gold.stream_error_alerts(warehouse, inbox.stream, ledger_df).awaitTermination()
    assert collect_sorted(warehouse.error_alerts.read(), "string(window_start)") == [
        ("2025-01-05 06:00:00",)
    ]


def test_records_stay_pending_until_their_batch_is_loaded(
    spark, warehouse, inbox, tmp_path, run_with_a_stop
):
    ledger_inbox = Inbox(spark, tmp_path / "ledger", schemas.LEDGER)

    def start_query():
        return silver.stream_measurements(
            Warehouse(spark, warehouse.root), inbox.stream, ledger_inbox.stream
        )

    inbox.deliver(
        records("late", [make_reading(), make_reading(flow_raw="?")])
        + records("never", [make_reading()])
    )
    ledger_inbox.deliver([batch("early"), batch("late", status="loading")])
    start_query().awaitTermination()
    assert warehouse.measurements.read().isEmpty()

    inbox.deliver(records("early", [make_reading()]))
    ledger_inbox.deliver([batch("late"), batch("late"), batch("early")])
    run_with_a_stop(start_query, "silver/waiting_records")
    assert collect_sorted(warehouse.measurements.read(), "batch_id") == [
        ("early",),
        ("late",),
    ]
    assert collect_sorted(
        warehouse.quarantine.read(), "batch_id", "source_row_number"
    ) == [("late", 3)]
    assert collect_sorted(silver.get_pending_records(warehouse), "batch_id") == [
        ("never",)
    ]
    assert "increment-0" not in warehouse.waiting_records.changed_parts(since=1)
    silver.prune_pending_records(warehouse)
    assert collect_sorted(warehouse.waiting_records.read(), "batch_id") == [("never",)]


def test_replaying_completed_micro_batch_does_not_lose_pending_records(
    spark, warehouse
):
    raw_df, ledger_df = sources(spark, (batch("b"), [make_reading()]))
    silver.process_micro_batch(warehouse, raw_df, ledger_df.limit(0), "first")
    for _ in range(2):
        silver.process_micro_batch(warehouse, raw_df.limit(0), ledger_df, "second")
    assert warehouse.measurements.read().count() == 1


def test_exports_are_ingested_exactly_once_on_arrival(
    spark, warehouse, tmp_path, run_with_a_stop
):
    notifications = Inbox(spark, tmp_path / "notices", schemas.UPLOADS)
    for name, content in {
        "empty.csv": b"",
        "good.csv": csv_bytes([make_reading()] * 2),
    }.items():
        (tmp_path / name).write_bytes(content)
        notifications.deliver(
            [{"object_key": name, "uploaded_at": utc("2025-02-01")}] * 2
        )

    run_with_a_stop(
        lambda: bronze.stream_exports(warehouse, tmp_path, notifications.stream),
        "bronze/records",
    )
    assert collect_sorted(warehouse.ledger.read(), "file_name", "status") == [
        ("empty.csv", "failed"),
        ("good.csv", "loaded"),
    ]
    assert collect_sorted(warehouse.records.read(), "source_row_number") == [(2,), (3,)]
    assert collect_sorted(warehouse.load_reports.read(), "outcome") == [
        ("failed",),
        ("resumed",),
    ]


def test_watch_folder_matches_batch_ingestion(
    spark, warehouse, tmp_path, run_with_a_stop
):
    landing_dir = tmp_path / "lán ding"
    (landing_dir / "2025").mkdir(parents=True)
    (landing_dir / "2025/week 1%20é.csv").write_bytes(csv_bytes([make_reading()]))
    bronze.watch_folder(warehouse, landing_dir).awaitTermination()
    for name in ("_x.csv", ".x.csv", "empty.csv"):
        (landing_dir / name).write_bytes(
            b"" if name == "empty.csv" else csv_bytes([make_reading()])
        )
        backdate_file(landing_dir / name, 30)
    run_with_a_stop(
        lambda: bronze.watch_folder(warehouse, landing_dir), "bronze/batches"
    )
    bronze.watch_folder(warehouse, landing_dir).awaitTermination()

    batch_report = ingest_folder(Warehouse(spark, tmp_path / "other"), landing_dir)
    assert (batch_report.counts["loaded"], batch_report.counts["failed"]) == (3, 1)
    assert collect_sorted(warehouse.load_reports.read()) == collect_sorted(
        batch_report.files
    )
    assert warehouse.records.read().count() == 3


def test_month_old_file_is_merged_and_superseded_folders_are_deleted(
    spark, warehouse, inbox, setting
):
    setting(HISTORY_SETTING, 0)
    ledger_df = make_df(spark, [batch("b")], schemas.LEDGER)
    for i, days_old in enumerate((0, 30)):
        inbox.deliver(
            records("b", [make_reading(MONDAY + i * HOUR)], first_row=2 + i), days_old
        )
        gold.stream_facts(
            warehouse, inbox.stream, ledger_df, daily_tables=["daily_total"]
        ).awaitTermination()
    assert collect_sorted(warehouse.facts.read(), "measure_hour") == [(0,), (1,)]
    assert collect_sorted(warehouse.daily_total.read(), "flow_sum") == [(200,)]
    assert (
        warehouse.facts.superseded_folders()
        == warehouse.daily_total.superseded_folders()
        == []
    )
