"""Table definitions for the bronze, silver and gold layers, stored under one root directory."""

import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanewise.session import job_folder
from lanewise.sources import schemas
from lanewise.sources.dataset import Dataset
from lanewise.sources.folder import Folder
from lanewise.sources.table import Table

_BATCH_LIST_SCHEMA = "batch_id string"


def _table_property(path: str, **table_options) -> cached_property:
    return cached_property(
        lambda self: Table(self.spark, f"{self.root}/{path}", **table_options)
    )


def _date_partitioned_table(path: str, *sort_by: str) -> cached_property:
    return _table_property(
        path, partition_by="measure_date", bucket_by="site_id", sort_by=sort_by
    )


class Warehouse:
    """Catalog of all tables and their storage layouts. All state lives under the root directory."""

    ledger = _table_property("bronze/batches", schema=schemas.LEDGER)
    records = _table_property("bronze/records", schema=schemas.RECORDS)
    archive = _table_property("bronze/archived_records", schema=schemas.RECORDS)
    load_reports = _table_property("bronze/load_reports")
    seen_files = _table_property(
        "bronze/seen_files", schema="file string, n_bytes bigint, modified_at timestamp"
    )
    set_aside_batches = _table_property(
        "bronze/set_aside_batches", schema=f"{_BATCH_LIST_SCHEMA}, reason string"
    )

    measurements = _table_property("silver/measurements")
    quarantine = _table_property("silver/quarantine")
    silver_batches = _table_property("silver/batches", schema=_BATCH_LIST_SCHEMA)
    released_batches = _table_property("silver/released_batches", schema=schemas.LEDGER)
    waiting_records = _table_property("silver/waiting_records", schema=schemas.RECORDS)
    site_dimension = _table_property("silver/site_dimension")
    site_summary = _table_property("silver/site_summary")
    status_daily = _table_property("silver/status_daily")

    facts = _date_partitioned_table("gold/hourly_facts", "site_id", "period_start")
    gold_batches = _table_property("gold/batches", schema=_BATCH_LIST_SCHEMA)
    withdrawn_batches = _table_property(
        "gold/withdrawn_batches", schema=_BATCH_LIST_SCHEMA
    )
    daily_total = _date_partitioned_table("gold/daily_total", "site_id")
    daily_category = _date_partitioned_table("gold/daily_category", "site_id")
    daily_quality = _table_property("gold/daily_quality")
    error_alerts = _table_property(
        "gold/error_alerts", partition_by="month_start", sort_by=["site_id"]
    )
    latest_readings = _table_property("gold/latest_readings")

    test_results = _table_property("quality/test_results")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a new subdirectory of the cluster's shared directory."""
        return cls(spark, job_folder(spark, "warehouse"))

    def adopt(self, dataset: Dataset) -> "Warehouse":
        """Register a dataset's ledger and raw records in place, without copying or modifying them."""
        self.ledger.attach(dataset.path("ingestion_batches"))
        self.records.attach(dataset.path("raw_records"))
        return self

    def gold_table(self, model_name: str) -> Table:
        """Return the fact table or a daily table by model name."""
        return self.facts if model_name == "hourly_facts" else getattr(self, model_name)

    def tables(self) -> dict[str, Table]:
        """Return the tables that have been written, keyed by name."""
        table_names = (
            name
            for name, attr in vars(Warehouse).items()
            if isinstance(attr, cached_property)
        )
        return {
            name: table
            for name in table_names
            if (table := getattr(self, name)).exists()
        }

    @property
    def editions(self) -> Folder:
        """The manifest directory: one JSON Lines file per published edition, with one line per table."""
        return Folder(self.spark, f"{self.root}/editions")

    def current_edition(self) -> list[dict]:
        """Return the latest edition's manifest entries, or an empty list if none has been published."""
        file_name = self.editions.last_name("*.json")
        return (
            list(map(json.loads, self.editions.read_text(file_name).splitlines()))
            if file_name
            else []
        )

    def published_folders(self) -> list[str]:
        """Return the data directories referenced by the current edition."""
        return [
            folder for entry in self.current_edition() for folder in entry["folders"]
        ]

    def stream_progress(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream that writes to this warehouse."""
        return f"{self.root}/streams/{stream_name}"


def publish_view(layer: str, name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temporary view ``<layer>_<name>`` and return it."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df
