"""Tests for exactly-once ingestion across interruptions and reruns, and for raw record archival."""

import pytest

from lanewise.ingest import ledger
from lanewise.ingest.ledger import RequestDefaults
from lanewise.ingest.loader import (
    FilesRejectedError,
    LoadJob,
    ingest_folder,
    ingest_named,
)
from lanewise.ingest.retention import archive_batches
from lanewise.models import gold, silver
from lanewise.sources import landing, schemas
from lanewise.sources.warehouse import Warehouse
from tests.awkward import csv_bytes
from tests.builders import (
    HOUR,
    MONDAY,
    Stopped,
    batch,
    make_df,
    make_reading,
    sources,
    collect_sorted,
)


@pytest.fixture
def landed(tmp_path):
    year_dir = tmp_path / "landing" / "2025"
    year_dir.mkdir(parents=True)
    (year_dir / "good.csv").write_bytes(
        csv_bytes([make_reading(), make_reading(), make_reading(MONDAY + HOUR)])
    )
    (year_dir / "wide.csv").write_bytes(b"a\n1\n1,2\n")
    return year_dir.parent


def get_visible_rows(warehouse: Warehouse) -> list[tuple]:
    measurements_df = silver.measurements(
        warehouse.records.read(), warehouse.ledger.read()
    )
    return collect_sorted(measurements_df, "object_key", "source_row_number")


ALL_ROWS = [("2025/good.csv", row_number) for row_number in (2, 3, 4)]


def test_ingest_reports_malformed_file_and_is_idempotent(warehouse, landed):
    defaults = RequestDefaults(request_id="r1", period_from="2025-01-01T00:00:00Z")
    report = ingest_folder(warehouse, landed, defaults=defaults)
    with pytest.raises(FilesRejectedError, match="1 failed"):
        report.raise_if_rejected()
    assert collect_sorted(
        warehouse.ledger.read(), "file_name", "status", "rows_loaded", "error_message"
    ) == [
        ("good.csv", "loaded", 3, None),
        ("wide.csv", "failed", 0, "Row 3 has more values than the header."),
    ]
    batch_metadata = collect_sorted(
        warehouse.ledger.read(), "request_id", "unix_seconds(period_from)", "batch_id"
    )
    assert {row[:2] for row in batch_metadata} == {("r1", 1735689600)}

    (landed / "2025" / "wide.csv").write_bytes(b"a\n1\n")
    versions = warehouse.ledger.version(), warehouse.records.version()
    rerun_report = ingest_folder(warehouse, landed)
    assert collect_sorted(rerun_report.files, "outcome", "status") == [
        ("conflict", "failed"),
        ("skipped", "loaded"),
    ]
    assert (warehouse.ledger.version(), warehouse.records.version()) == versions
    assert get_visible_rows(warehouse) == ALL_ROWS


def test_ingest_resumes_after_interruption_at_each_step(
    spark, warehouse, landed, stop_before, monkeypatch
):
    identity_columns = ("batch_id", "batch_time", "created_at")
    stop_before("bronze/records")
    with pytest.raises(Stopped):
        ingest_folder(warehouse, landed)
    registered_batches = collect_sorted(warehouse.ledger.read(), *identity_columns)
    assert collect_sorted(warehouse.ledger.read(), "status") == [("loading",)] * 2

    stop_before("bronze/batches")
    with pytest.raises(Stopped):
        ingest_folder(Warehouse(spark, warehouse.root), landed)
    assert warehouse.records.read().isEmpty()

    original_settle = LoadJob.settle
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            LoadJob,
            "settle",
            lambda job: stop_before("bronze/batches") or original_settle(job),
        )
        ingest_folder(Warehouse(spark, warehouse.root), landed)
    assert warehouse.records.read().count() == 3
    assert get_visible_rows(warehouse) == []

    report = ingest_folder(Warehouse(spark, warehouse.root), landed)
    assert collect_sorted(report.files, "outcome", "rows_added") == [
        ("failed", None),
        ("resumed", 0),
    ]
    assert get_visible_rows(warehouse) == ALL_ROWS
    assert (
        collect_sorted(warehouse.ledger.read(), *identity_columns) == registered_batches
    )


def test_ingest_named_does_not_list_landing_directory(warehouse, landed, monkeypatch):
    monkeypatch.delattr(landing, "list_files")
    for outcome in ("loaded", "skipped"):
        report = ingest_named(
            warehouse, landed, ["2025/good.csv", "2025/good.csv", "absent.csv"]
        )
        assert collect_sorted(report.files, "object_key", "outcome") == [
            ("2025/good.csv", outcome),
            ("absent.csv", "missing"),
        ]
        assert not report.succeeded
    assert get_visible_rows(warehouse) == ALL_ROWS
    assert collect_sorted(
        warehouse.ledger.read(), "file_name", "batch_time IS NULL"
    ) == [("good.csv", False)]


def test_retry_marks_batch_as_loading_and_clears_previous_error(warehouse, landed):
    ingest_folder(warehouse, landed)
    report = ingest_named(warehouse, landed, ["2025/wide.csv"])
    loading_ledger_df = warehouse.ledger.read(version=report.loading_version)
    assert collect_sorted(
        loading_ledger_df, "status", "error_message", "rows_read"
    ) == [("loaded", None, 3), ("loading", None, 0)]
    assert collect_sorted(warehouse.ledger.read(), "status") == [
        ("failed",),
        ("loaded",),
    ]


def test_file_deleted_during_ingest_does_not_block_other_files(
    warehouse, landed, monkeypatch
):
    file_to_delete = landed / "fleeting.csv"
    original_store = LoadJob.store
    file_to_delete.write_bytes(csv_bytes([make_reading()]))

    def delete_file_and_store(job: LoadJob) -> None:
        file_to_delete.unlink(missing_ok=True)
        original_store(job)

    monkeypatch.setattr(LoadJob, "store", delete_file_and_store)
    assert ingest_folder(warehouse, landed).counts["missing"] == 1
    assert get_visible_rows(warehouse) == ALL_ROWS


def test_empty_landing_directory_is_a_noop(warehouse, tmp_path):
    (tmp_path / "empty").mkdir()
    assert ingest_folder(warehouse, tmp_path / "empty").succeeded
    assert not warehouse.ledger.exists()


def test_batch_registration_is_idempotent(spark, warehouse, landed):
    files_df = landing.fingerprint(landing.list_landed_files(spark, landed))
    registered_batches = collect_sorted(ledger.register(warehouse.ledger, files_df))
    assert len(registered_batches) == 2
    assert collect_sorted(ledger.register(warehouse.ledger, files_df)) == []
    assert collect_sorted(warehouse.ledger.read()) == registered_batches


def test_long_error_message_is_truncated(spark):
    results_df = make_df(
        spark,
        [("b", None, "é" * 20_000)],
        "batch_id string, rows_loaded bigint, error string",
    )
    updated_ledger_df = ledger.apply_load_results(
        make_df(spark, [batch("a"), batch("b")], schemas.LEDGER), results_df
    )
    assert collect_sorted(updated_ledger_df, "status", "length(error_message)") == [
        ("failed", 10_000),
        ("loaded", None),
    ]


def test_archival_resumes_after_interruption_and_skips_unprocessed_batches(
    spark, warehouse, stop_before
):
    records_df, batches_df = sources(
        spark,
        (batch("replaced", "2025-01-01"), [make_reading(), make_reading()]),
        (batch("unbuilt", "2025-01-01"), [make_reading(MONDAY + HOUR)]),
        (batch("recent", "2025-01-20"), [make_reading()]),
        (batch("current", "2025-01-30"), [make_reading()]),
    )
    warehouse.ledger.append(batches_df)
    warehouse.records.append(records_df.filter("batch_id <> 'current'"), "old")
    warehouse.records.append(records_df.filter("batch_id = 'current'"), "new")
    processed_batches_df = batches_df.filter("batch_id <> 'unbuilt'")
    facts_df = gold.hourly_facts(silver.measurements(records_df, processed_batches_df))
    initial_version = warehouse.records.version().number

    stop_before("bronze/records")
    with pytest.raises(Stopped):
        archive_batches(warehouse, facts_df, days=10, built=processed_batches_df)
    assert warehouse.records.read().count() == 5

    for _ in range(2):
        plan_df = archive_batches(
            warehouse, facts_df, days=10, built=processed_batches_df
        )
        assert collect_sorted(plan_df.filter("action = 'archive'")) == [
            ("replaced", "archive", 2, 0, 0, 2)
        ]
    assert collect_sorted(
        warehouse.records.read().union(warehouse.archive.read())
    ) == collect_sorted(records_df)
    assert "new" not in warehouse.records.changed_parts(initial_version)
