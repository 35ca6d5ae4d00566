"""Read source tables from a folder where each is stored as ``<name>.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lanewise.sources import schemas
from lanewise.sources.folder import Folder


class Dataset:
    """Read-only access to the source tables, with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the table's path, which may be a single Parquet file or a directory."""
        return f"{self.folder}/{table}.parquet"

    def n_bytes(self, table: str) -> int:
        """Return the table's size in bytes, or zero if it does not exist."""
        folder = Folder(self.spark, self.folder)
        name = f"{table}.parquet"
        return folder.usage(name)[0] if folder.has(name) else 0

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    @cached_property
    def ledger(self) -> DataFrame:
        """Ingestion batch history, with one row per registered export."""
        return self._read("ingestion_batches", schemas.LEDGER)

    @cached_property
    def records(self) -> DataFrame:
        """One row per CSV record, with its raw values as a JSON payload."""
        return self._read("raw_records", schemas.RECORDS)

    @cached_property
    def export_files(self) -> DataFrame:
        """One row per landing folder file, with its binary content."""
        return self._read("export_files", schemas.EXPORT_FILES)

    @cached_property
    def requests(self) -> DataFrame:
        """Export requests submitted to the data portal."""
        return self._read("export_requests", schemas.REQUESTS)

    @cached_property
    def site_versions(self) -> DataFrame:
        """Versioned reference data for measurement sites, as delivered with the exports."""
        return self._read("site_versions", schemas.SITE_VERSIONS)

    @cached_property
    def site_positions(self) -> DataFrame:
        """Versioned position of each site along its carriageway."""
        return self._read("site_positions", schemas.SITE_POSITIONS)

    @cached_property
    def corridor_hours(self) -> DataFrame:
        """Typed hourly totals for densely monitored corridors, delivered without export files."""
        return self._read("corridor_hours", schemas.CORRIDOR_HOURS)
