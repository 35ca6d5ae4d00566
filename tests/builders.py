"""Builders for small test inputs. All sites, files and values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.models import gold, silver
from lanewise.models.fields import FIELD_MAP
from lanewise.sources import schemas

FIELD_TO_HEADER = {field: header for header, field in FIELD_MAP.items()}
MONDAY = datetime(2025, 1, 6)
HOUR = timedelta(hours=1)

SCHEMAS = {
    "export_files": schemas.EXPORT_FILES,
    "export_requests": schemas.REQUESTS,
    "ingestion_batches": schemas.LEDGER,
    "raw_records": schemas.RECORDS,
    "site_versions": schemas.SITE_VERSIONS,
    "site_positions": schemas.SITE_POSITIONS,
    "corridor_hours": schemas.CORRIDOR_HOURS,
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions (default: all columns) as sorted tuples."""
    selected_df = df.selectExpr(*(columns or "*"))
    aliases = [f"c{n}" for n in range(len(selected_df.columns))]
    return [
        tuple(row)
        for row in selected_df.toDF(*aliases)
        .repartition(1)
        .sortWithinPartitions(aliases)
        .collect()
    ]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def batch(batch_id: str, time: str = "2025-02-01", **changes) -> dict:
    file_name = changes.get("file_name", f"{batch_id}.csv")
    return {
        "batch_id": batch_id,
        "export_name": "weekly",
        "object_key": f"{batch_id}/{file_name}",
        "file_name": file_name,
        "aggregation_period": "uur",
        "aggregation_variant": "ongewogen",
        "status": "loaded",
        **dict.fromkeys(["batch_time", "created_at", "updated_at"], utc(time)),
        **changes,
    }


def make_reading(start: datetime = MONDAY, minutes: float = 60, **changes) -> dict:
    """Build a reading keyed by CSV header, defaulting to one valid hour of total traffic."""
    values = {
        "site_id": "A",
        "site_index": 1,
        "period_start": start,
        "period_end": start + timedelta(minutes=minutes),
        "lane": "lane1",
        "vehicle_category": "anyVehicle",
        "flow_raw": 100,
        "speed_raw": 80,
        "speed_obs": 10,
        **changes,
    }
    return {
        FIELD_TO_HEADER.get(field, field): None if value is None else str(value)
        for field, value in values.items()
    }


def records(batch_id: str, payloads: list, first_row: int = 2) -> list[dict]:
    return [
        {
            "batch_id": batch_id,
            "source_row_number": row_number,
            "payload": payload if isinstance(payload, str) else json.dumps(payload),
            "ingested_at": utc("2025-02-01"),
        }
        for row_number, payload in enumerate(payloads, first_row)
    ]


def sources(spark, *batches: tuple[dict, list]) -> tuple[DataFrame, DataFrame]:
    """Build the raw records and ledger DataFrames from (batch, payloads) pairs."""
    raw_records = [
        row
        for entry, payloads in batches
        for row in records(entry["batch_id"], payloads)
    ]
    ledger = [entry for entry, _ in batches]
    return make_df(spark, raw_records, schemas.RECORDS), make_df(
        spark, ledger, schemas.LEDGER
    )


def measurements(spark, payloads: list, keep=()) -> DataFrame:
    return silver.measurements(*sources(spark, (batch("b"), payloads)), keep=keep)


def facts(spark, payloads: list) -> DataFrame:
    return gold.hourly_facts(measurements(spark, payloads))


def make_total_hours(spark, payloads: list) -> DataFrame:
    return gold.total_hours(facts(spark, payloads))


def site(site_id: str, version: int = 1, **changes) -> dict:
    location = {
        "latitude": 52.0,
        "longitude": 5.0,
        "road_number": "W1",
        "direction": "noord",
    }
    return {"site_id": site_id, "site_version": version, **location, **changes}
