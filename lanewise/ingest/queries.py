"""Ingestion and ledger jobs that run on a dataset folder.

File-based jobs first unpack the dataset's export files into a landing folder. Jobs that write
use a new warehouse seeded with the dataset's ledger and raw records.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.expressions import literal, named, is_in
from lanewise.functions.parsing import parse_json_object
from lanewise.ingest import freshness, ledger
from lanewise.ingest.loader import ATTEMPTED, LoadJob, ingest_folder, ingest_named
from lanewise.ingest.retention import archive_batches
from lanewise.models.layers import Layers
from lanewise.models.silver import loaded_batches
from lanewise.operators.joins import join_batches
from lanewise.quality.exports import header_conformity
from lanewise.sources import csv_exports, landing
from lanewise.sources.dataset import Dataset
from lanewise.sources.warehouse import Warehouse


def _read_landed_files(dataset: Dataset) -> DataFrame:
    return landing.list_landed_files(
        dataset.spark, *landing.unpack(dataset.export_files)
    )


def _scan_file_shapes(dataset: Dataset) -> DataFrame:
    return csv_exports.file_shapes(csv_exports.scan_spans(_read_landed_files(dataset)))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of every valid export as raw text, with source row numbers."""
    return csv_exports.read_records(
        csv_exports.scan_spans(_read_landed_files(Dataset(spark, data_dir)))
    )


def csv_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's CSV structure, reporting any failure reason and the first malformed row."""
    return _scan_file_shapes(Dataset(spark, data_dir)).select(
        "object_key", "verdict", "n_columns", "n_records", "n_short", "first_bad_row"
    )


def export_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each export's header, byte order mark and delimiter against the data contract."""
    return header_conformity(_scan_file_shapes(Dataset(spark, data_dir)))


def file_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's checksum and size, flagging incomplete reads and duplicate uploads."""
    return landing.find_duplicate_files(
        landing.fingerprint(_read_landed_files(Dataset(spark, data_dir)))
    )


def plan_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return each file's action: load, skip, resume or conflict."""
    dataset = Dataset(spark, data_dir)
    plan = ledger.plan_batches(
        landing.fingerprint(_read_landed_files(dataset)), dataset.ledger
    )
    return plan.select("object_key", "action", "batch_id", "ledger_status")


def register_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new files and return the ledger rows added for them."""
    dataset = Dataset(spark, data_dir)
    ledger_table = Warehouse.fresh(spark).adopt(dataset).ledger
    new_batches = ledger.register(
        ledger_table, landing.fingerprint(_read_landed_files(dataset)), dataset.requests
    )
    return new_batches.drop("error_message", "created_at", "updated_at")


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unfinished batch's last stored row and whether the batch can be resumed."""
    dataset = Dataset(spark, data_dir)
    return ledger.resume_points(dataset.ledger, dataset.records)


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ledger row counts with stored record counts, numbering batches newest first."""
    dataset = Dataset(spark, data_dir)
    return ledger.batch_audit(dataset.ledger, dataset.records)


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which recurring exports are overdue relative to their usual arrival interval."""
    return freshness.export_freshness(Dataset(spark, data_dir).ledger)


def ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports and return the outcome for each file."""
    dataset = Dataset(spark, data_dir)
    folder, uploads = landing.unpack(dataset.export_files)
    warehouse = Warehouse.fresh(spark).adopt(dataset)
    report = ingest_folder(
        warehouse, folder, uploads=uploads, requests=dataset.requests
    )
    return report.files.drop("error")


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop a load before it commits, rerun it and return the stored records."""
    dataset = Dataset(spark, data_dir)
    folder, uploads = landing.unpack(dataset.export_files)
    warehouse = Warehouse.fresh(spark).adopt(dataset)
    interrupted_job = LoadJob(
        warehouse, landing.list_landed_files(spark, folder, uploads), dataset.requests
    )
    interrupted_job.register()
    interrupted_job.store()

    reopened_warehouse = Warehouse(spark, warehouse.root)
    ingest_folder(
        reopened_warehouse, folder, uploads=uploads, requests=dataset.requests
    )
    batches = loaded_batches(reopened_warehouse.ledger.read()).select(
        "batch_id", "object_key"
    )
    payload_schema = literal(
        "id_meetlocatie string, start_meetperiode string, gem_intensiteit string"
    )
    fields_expr = f"inline(array({parse_json_object('payload', payload_schema)})) AS (site_text, start_text, flow_text)"
    records = reopened_warehouse.records.read().selectExpr(
        "batch_id", "source_row_number", fields_expr
    )
    return join_batches(records, batches).select(
        "object_key", "source_row_number", "site_text", "start_text", "flow_text"
    )


def ingest_named_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending exports by object key and report their ledger state before, during and after the load."""
    dataset = Dataset(spark, data_dir)
    folder, uploads = landing.unpack(dataset.export_files)
    pending = (
        uploads.drop("file")
        .join(
            dataset.ledger.selectExpr("object_key", "status AS status_before"),
            "object_key",
            "full",
        )
        .filter("NOT status_before <=> 'loaded'")
    )
    warehouse = Warehouse.fresh(spark).adopt(dataset)
    upload_metadata = pending.selectExpr("*", landing.UNPACKED_FILE)
    report = ingest_named(
        warehouse, folder, pending, uploads=upload_metadata, requests=dataset.requests
    )

    ledger_during = warehouse.ledger.read(version=report.loading_version).selectExpr(
        "object_key",
        "status AS status_during",
        "error_message AS error_during",
        "rows_loaded AS rows_during",
    )
    stored_counts = (
        warehouse.records.read().groupBy("batch_id").agg(*named(n="count(*)"))
    )
    ledger_after = (
        warehouse.ledger.read()
        .join(stored_counts, "batch_id", "left")
        .selectExpr(
            "object_key",
            "status AS status_after",
            "IF(status = 'loaded', coalesce(n, 0), NULL) AS n_stored",
        )
    )
    attempted_files = report.files.filter(is_in("outcome", ATTEMPTED))
    return (
        report.files.select("object_key", "outcome")
        .join(pending.select("object_key", "status_before"), "object_key")
        .join(
            ledger_during.join(attempted_files, "object_key", "left_semi"),
            "object_key",
            "left",
        )
        .join(ledger_after, "object_key", "left")
    )


def raw_retention(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Archive old batches that no fact references, working on a copy of the raw records."""
    layers = Layers(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.ledger.attach(layers.path("ingestion_batches"))
    warehouse.records.append(layers.records)
    return archive_batches(warehouse, layers.facts(), days)
