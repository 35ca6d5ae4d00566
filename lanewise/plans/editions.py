"""Publish all layers atomically, under names that persist across sessions.

An edition is a zero-copy snapshot: a small manifest, ``editions/<number>.json``, that lists the
schema and Parquet folders of every table. The folders are immutable and the manifest is written
atomically, so readers always see one complete edition. ``read_published`` is a minimal reader;
any engine that supports JSON and Parquet can do the same.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.models import silver
from lanewise.models.fields import FIELD_MAP, TEST_FILES
from lanewise.plans.incremental import DAILY_MODELS, refresh_layers
from lanewise.sources.warehouse import Warehouse

LAYERS = {
    "bronze": ("ingestion_batches", "raw_records"),
    "silver": ("staged_records", "silver_measurements", "site_summary", "status_daily"),
    "gold": ("hourly_facts", *DAILY_MODELS),
}

_AUDIT_COLUMNS = ("added_in_run", "last_run")
_DERIVED_COLUMNS = (
    "measure_date",
    "measure_hour",
    "quality_status",
    "flow_usable",
    "speed_usable",
)
_MANIFEST_SCHEMA = "edition int, layer string, name string, columns string, base_path string, folders array<string>"


def publish(
    warehouse: Warehouse,
    field_map: Mapping[str, str] = FIELD_MAP,
    excluded_files: Sequence[str] = TEST_FILES,
) -> int:
    """Refresh all models from bronze, publish them as the next edition and return its number."""
    refresh_layers(warehouse, field_map, excluded_files)
    measurements = warehouse.measurements.read()
    tables = {
        "ingestion_batches": warehouse.ledger,
        "raw_records": warehouse.records,
        "staged_records": warehouse.measurements,
        "silver_measurements": warehouse.measurements,
        "site_summary": warehouse.site_summary.replace(
            silver.site_summary(measurements)
        ),
        "status_daily": warehouse.status_daily.replace(
            silver.status_daily(measurements)
        ),
        **{name: warehouse.gold_table(name) for name in LAYERS["gold"]},
    }
    edition_number = (
        max((entry["edition"] for entry in warehouse.current_edition()), default=0) + 1
    )

    def build_manifest_entry(layer: str, name: str) -> str:
        published_df = (
            tables[name]
            .read()
            .drop(
                *_AUDIT_COLUMNS, *(_DERIVED_COLUMNS if name == "staged_records" else ())
            )
        )
        metadata = {
            "edition": edition_number,
            "layer": layer,
            "name": name,
            "columns": published_df.schema.toDDL(),
        }
        return json.dumps(metadata | tables[name].location())

    manifest_lines = (
        build_manifest_entry(layer, name)
        for layer, names in LAYERS.items()
        for name in names
    )
    warehouse.editions.create_text(
        f"{edition_number:010}.json", "\n".join(manifest_lines)
    )
    return edition_number


def read_published(
    spark: SparkSession, root: str, layers: Sequence[str] = tuple(LAYERS)
) -> dict[str, DataFrame]:
    """Return the current edition's tables, keyed by ``<layer>.<name>``. Only ``layers`` are read."""
    entries = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .json(f"{root}/editions/*.json")
        .filter(F.col("layer").isin(*layers))
    )
    tables = {}
    for entry in entries.filter(
        F.col("edition") == entries.select(F.max("edition")).scalar()
    ).collect():
        reader = spark.read.schema(entry.columns)
        if entry.base_path and entry.folders:
            reader = reader.option("basePath", entry.base_path)
        column_names = StructType.fromDDL(entry.columns).names
        tables[f"{entry.layer}.{entry.name}"] = reader.parquet(*entry.folders).select(
            *column_names
        )
    return tables
