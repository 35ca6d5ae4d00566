"""Batch ledger operations: plan loads, register batches, track status and find resume points."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.functions.expressions import literal, named
from lanewise.operators.sequence import with_global_row_number
from lanewise.sources import schemas
from lanewise.sources.table import Table

MAX_ERROR_LENGTH = 10_000

# Deterministic UUID from the checksum and object key, so task and job retries produce the same id.
NEW_BATCH_ID = (
    "regexp_replace(sha2(concat(checksum_sha256, object_key), 256),"
    " '(.{8})(.{4})(.{3})(.{3})(.{12}).+', '$1-$2-5$3-8$4-$5')"
)


@dataclass(frozen=True)
class RequestDefaults:
    """Default batch metadata for fields that the export request does not specify.

    Periods are ISO timestamps. The other values match the data portal's defaults.
    """

    request_id: str | None = None
    export_name: str = "intensiteit-snelheid-export"
    period_from: str | None = None
    period_to: str | None = None
    aggregation_period: str = "uur"
    aggregation_variant: str = "ongewogen"
    completeness_included: bool = False


def plan_batches(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ``action`` for each fingerprinted file: load, conflict, skip or resume.

    Files are matched on object key only; identical content under a new key is a new batch.
    """
    registered = ledger.selectExpr(
        "object_key",
        "batch_id",
        "status AS ledger_status",
        "checksum_sha256 AS ledger_checksum",
    )
    action = """
        CASE WHEN batch_id IS NULL THEN 'load'
             WHEN (ledger_checksum = checksum_sha256) IS NOT TRUE THEN 'conflict'
             WHEN ledger_status = 'loaded' THEN 'skip'
             ELSE 'resume' END
    """
    return files.join(registered, "object_key", "left").selectExpr(
        "*", f"{action} AS action"
    )


def build_new_batches(
    files: DataFrame,
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
) -> DataFrame:
    """Build a ledger row with status ``loading`` for each fingerprinted file."""
    schema = StructType.fromDDL(schemas.LEDGER)
    metadata = files.select(
        "object_key", "request_id", "checksum_sha256", "uploaded_at"
    )
    if requests is not None:
        metadata = metadata.join(requests, "request_id", "left")

    def column_or_default(column: str, default: object) -> str:
        fallback = (
            f"CAST({literal(default)} AS {schema[column].dataType.simpleString()})"
        )
        return (
            f"coalesce({column}, {fallback})"
            if column in metadata.columns
            else fallback
        )

    column_exprs = {
        **{
            name: column_or_default(name, value)
            for name, value in asdict(defaults or RequestDefaults()).items()
        },
        "batch_id": NEW_BATCH_ID,
        "file_name": "substring_index(object_key, '/', -1)",
        "batch_time": "uploaded_at",
        "rows_read": "0L",
        "rows_loaded": "0L",
        "status": "'loading'",
        "error_message": literal(None),
        "created_at": "current_timestamp()",
        "updated_at": "current_timestamp()",
    }
    return metadata.selectExpr(
        *(f"{column_exprs.get(name, name)} AS {name}" for name in schema.names)
    )


def register(
    ledger: Table,
    files: DataFrame,
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
) -> DataFrame:
    """Append fully read, unregistered files to the ledger table and return the new rows."""
    previous_version = ledger.version().number
    new_files = files.filter("complete").join(ledger.read(), "object_key", "left_anti")
    ledger.append(build_new_batches(new_files, requests, defaults))
    return ledger.read(ledger.changed_parts(previous_version))


def mark_resumed(ledger: DataFrame, resumed: DataFrame) -> DataFrame:
    """Return the ledger with ``resumed`` batches reset to ``loading`` and row counts set to ``n_records``."""
    return _with_state(
        ledger, resumed.select("batch_id", "n_records"), "'loading'", "NULL"
    )


def apply_load_results(ledger: DataFrame, results: DataFrame) -> DataFrame:
    """Return the ledger with finished batches marked ``loaded`` (with row counts) or ``failed``.

    Each row of ``results`` has a ``batch_id`` and either ``rows_loaded`` or an ``error``.
    """
    updates = results.selectExpr("batch_id", "rows_loaded AS n_records", "error")
    status_expr = "IF(error IS NULL, 'loaded', 'failed')"
    return _with_state(ledger, updates, status_expr, f"left(error, {MAX_ERROR_LENGTH})")


def _with_state(
    ledger: DataFrame, updates: DataFrame, status_expr: str, error_expr: str
) -> DataFrame:
    update_exprs = {
        "rows_read": "coalesce(n_records, rows_read)",
        "rows_loaded": "coalesce(n_records, rows_loaded)",
        "status": status_expr,
        "error_message": error_expr,
        "updated_at": "current_timestamp()",
    }
    return ledger.join(
        updates.selectExpr("*", "true AS changes"), "batch_id", "left"
    ).selectExpr(
        *(
            (
                f"IF(changes, {update_exprs[name]}, {name}) AS {name}"
                if name in update_exprs
                else name
            )
            for name in ledger.columns
        )
    )


def _with_stored_counts(batches: DataFrame, records: DataFrame) -> DataFrame:
    stored_counts = records.groupBy("batch_id").agg(
        *named(n_stored="count(*)", last_row="max(source_row_number)")
    )
    return batches.join(stored_counts, "batch_id", "left").fillna(
        {"n_stored": 0, "last_row": 1}
    )


def resume_points(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Return the resume point of each unfinished batch. Resuming requires contiguous stored rows."""
    is_contiguous = "n_stored = last_row - 1"
    return _with_stored_counts(ledger.filter("status <> 'loaded'"), records).selectExpr(
        "batch_id",
        "object_key",
        "status",
        "n_stored",
        "last_row",
        f"{is_contiguous} AS resumable",
        f"IF({is_contiguous}, last_row + 1, NULL) AS next_row",
    )


def batch_audit(ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile ledger row counts with stored record counts, numbering batches newest first."""
    columns = [
        "batch_id",
        "file_name",
        "checksum_sha256",
        "rows_read",
        "rows_loaded",
        "status",
    ]
    numbered = with_global_row_number(
        ledger.select(*columns, "batch_time"), [F.desc("batch_time"), "batch_id"]
    )
    return _with_stored_counts(numbered, records).selectExpr(
        "position",
        *columns,
        "batch_time",
        "n_stored",
        "rows_read <=> n_stored AND rows_loaded <=> n_stored AS counts_agree",
    )
