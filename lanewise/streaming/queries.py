"""Streaming job entry points. Each replays a dataset directory into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.models.fields import MEASUREMENT_KEY, VERSION_ORDER
from lanewise.session import job_folder
from lanewise.sources import landing, schemas
from lanewise.sources.dataset import Dataset
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming import bronze, gold, silver
from lanewise.streaming.increments import replay, start

NUM_MICRO_BATCHES = 3

_QUALITY_COLUMNS = ("flow", "speed", "quality_status", "flow_usable", "speed_usable")


def _record_stream(dataset: Dataset) -> DataFrame:
    return replay(
        dataset.spark, dataset.path("raw_records"), schemas.RECORDS, NUM_MICRO_BATCHES
    )


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest export files through a landing directory in micro-batches and return the ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark).adopt(dataset)
    landing_dir = job_folder(spark, "landing")

    def unpack_and_ingest(files_df: DataFrame, epoch_id: int) -> None:
        _, uploads_df = landing.unpack(files_df, landing_dir)
        bronze.ingest_new_files(
            warehouse, landing_dir, uploads=uploads_df, requests=dataset.requests
        )

    exports_df = replay(
        spark, dataset.path("export_files"), schemas.EXPORT_FILES, NUM_MICRO_BATCHES
    )
    start(
        warehouse,
        "deliveries",
        exports_df,
        unpack_and_ingest,
        [warehouse.ledger],
        every=None,
    ).awaitTermination()
    return warehouse.ledger.read().selectExpr(
        "object_key",
        "file_name",
        "checksum_sha256",
        "status",
        "IF(status = 'loaded', rows_loaded, NULL) AS rows_loaded",
        "error_message IS NOT NULL AS has_error",
    )


def stream_silver_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver measurements table from independent record and ledger streams."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    ledger_df = replay(
        spark, dataset.path("ingestion_batches"), schemas.LEDGER, NUM_MICRO_BATCHES
    )
    silver.stream_measurements(
        warehouse, _record_stream(dataset), ledger_df
    ).awaitTermination()
    return warehouse.measurements.read().select(
        "record_id",
        "batch_id",
        "source_row_number",
        "batch_time",
        *MEASUREMENT_KEY,
        *_QUALITY_COLUMNS
    )


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with streaming upserts, applying corrections however late they arrive."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    gold.stream_facts(
        warehouse, _record_stream(dataset), dataset.ledger
    ).awaitTermination()
    return warehouse.facts.read().select(
        *MEASUREMENT_KEY,
        "record_id",
        "batch_id",
        "batch_time",
        "is_full_hour",
        "is_total",
        *_QUALITY_COLUMNS
    )


def stream_daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily totals, refreshing them after each micro-batch."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    gold.stream_facts(
        warehouse, _record_stream(dataset), dataset.ledger, daily_tables=["daily_total"]
    ).awaitTermination()
    return warehouse.daily_total.read().drop("last_run")


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites and 24-hour sliding windows with too many faulty or empty records."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    gold.stream_error_alerts(
        warehouse, _record_stream(dataset), dataset.ledger
    ).awaitTermination()
    return warehouse.error_alerts.read().drop("month_start")


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each series, flagging those that have stopped reporting."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    gold.stream_latest_readings(
        warehouse, _record_stream(dataset), dataset.ledger
    ).awaitTermination()
    return warehouse.latest_readings.read().drop(*VERSION_ORDER)
