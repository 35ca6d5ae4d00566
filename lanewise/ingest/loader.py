"""Exactly-once ingestion of CSV exports into the raw store and the ledger.

A load registers its batches, writes their records, and only then marks them ``loaded``.
Readers see only loaded batches, so a load can be interrupted at any point: the next run finds
the unfinished batches in the ledger and appends the missing records.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import is_in
from lanewise.ingest import ledger
from lanewise.ingest.ledger import RequestDefaults
from lanewise.operators.joins import BatchSet
from lanewise.operators.lineage import checkpoint, checkpoint_with_metrics
from lanewise.sources import csv_exports, landing
from lanewise.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCEPTED = ("loaded", "resumed")
REJECTED = ("missing", "short_read", "conflict", "refused", "failed")
OUTCOMES = (*ACCEPTED, "skipped", *REJECTED)
ATTEMPTED = (*ACCEPTED, "failed")

# Outcomes that can be determined without parsing the file; null if parsing is required.
_EARLY_OUTCOME = """
    CASE WHEN n_bytes IS NULL THEN 'missing'
         WHEN NOT complete THEN 'short_read'
         WHEN action = 'conflict' THEN 'conflict'
         WHEN action = 'skip' THEN 'skipped'
         WHEN NOT resumable THEN 'refused' END
"""

_OUTCOME_MESSAGE = """
    CASE {reason}
        WHEN 'missing' THEN 'No file has this object key.'
        WHEN 'short_read' THEN concat('Read ', n_bytes, ' bytes, not the whole file.')
        WHEN 'unreadable' THEN 'The file went away while it was being read.'
        WHEN 'record_too_long' THEN 'A record is too long to store; a quote may never be closed.'
        WHEN 'conflict' THEN 'The object key is registered with other content.'
        WHEN 'refused' THEN 'The rows stored for this batch have gaps.'
        WHEN 'bad_delimiter' THEN concat('Cannot split on the delimiter [', field_delimiter, '].')
        WHEN 'bad_encoding' THEN 'The file is not valid UTF-8.'
        WHEN 'no_header' THEN 'The file has no header.'
        WHEN 'no_rows' THEN 'The file has a header but no records.'
        WHEN 'too_many_values' THEN concat('Row ', {bad_row}, ' has more values than the header.')
    END AS error
"""


class FilesRejectedError(RuntimeError):
    """Raised when a load rejects some files. The remaining files are still loaded."""


@dataclass(frozen=True)
class LoadReport:
    """Per-file load outcomes and the file count for each outcome.

    ``loading_version`` is the ledger version after the batches were registered and before
    any records were written.
    """

    files: DataFrame
    counts: dict[str, int]
    loading_version: int | None = None

    def __str__(self) -> str:
        return (
            ", ".join(
                f"{count} {outcome}" for outcome, count in self.counts.items() if count
            )
            or "none"
        )

    @property
    def rejected(self) -> DataFrame:
        """The files that could not be loaded, each with its ``error``."""
        return self.files.filter(is_in("outcome", REJECTED))

    @property
    def succeeded(self) -> bool:
        """Whether every file is now loaded."""
        return not any(self.counts[outcome] for outcome in REJECTED)

    def raise_if_rejected(self) -> None:
        """Raise ``FilesRejectedError`` if any file was rejected."""
        if not self.succeeded:
            raise FilesRejectedError(f"Not all files were loaded: {self}.")


class LoadJob:
    """A single load of landed files. The constructor determines each file's outcome without writing."""

    def __init__(
        self,
        warehouse: Warehouse,
        files: DataFrame,
        requests: DataFrame | None = None,
        defaults: RequestDefaults | None = None,
    ):
        self._warehouse = warehouse
        self._requests = requests
        self._defaults = defaults
        self._ledger_version = warehouse.ledger.version().number
        load_plan = self._decide(files)
        self._spans = csv_exports.scan_spans(load_plan.filter("outcome IS NULL"))
        count_exprs = {
            outcome: f"count_if(outcome = '{outcome}')" for outcome in OUTCOMES
        }
        files, metrics = checkpoint_with_metrics(
            self._outcomes(load_plan), n_new="count_if(is_new)", **count_exprs
        )
        self._n_new = metrics.pop("n_new")
        self._n_resumed = sum(metrics[outcome] for outcome in ATTEMPTED) - self._n_new
        self._report = LoadReport(files.drop("is_new"), metrics)

    def run(self) -> LoadReport:
        """Register the batches, write their records and commit their final status."""
        self.register()
        loading_version = self._warehouse.ledger.version().number
        self.store()
        self.settle()
        log.log(
            logging.INFO if self._report.succeeded else logging.WARNING,
            "Files: %s",
            self._report,
        )
        return replace(self._report, loading_version=loading_version)

    def register(self) -> None:
        """Mark the batches ``loading`` in the ledger. Resumed batches keep their id and batch time."""
        table = self._warehouse.ledger
        files = csv_exports.file_shapes(self._spans)
        new_batches = ledger.build_new_batches(
            files.filter("action = 'load'"), self._requests, self._defaults
        )
        if self._n_resumed:
            resumed = files.filter("action = 'resume'").selectExpr(
                "batch_id", "last_row - 1 AS n_records"
            )
            table.replace(
                ledger.mark_resumed(table.read(), resumed).unionByName(new_batches)
            )
        elif self._n_new:
            table.append(new_batches)

    def store(self) -> None:
        """Atomically append the records that are not yet in the raw store."""
        if not any(self._report.counts[outcome] for outcome in ACCEPTED):
            return
        parsed = csv_exports.read_records(self._spans, carry=["batch_id", "last_row"])
        new_records = csv_exports.with_payload(
            parsed.filter("source_row_number > last_row")
        )
        self._warehouse.records.append(
            new_records.selectExpr(
                "batch_id",
                "source_row_number",
                "payload",
                "current_timestamp() AS ingested_at",
            )
        )

    def settle(self) -> None:
        """Mark the batches ``loaded``, which makes their records visible, or ``failed``."""
        if not self._n_new + self._n_resumed:
            return
        # Unless an earlier batch was resumed, only the rows added by this load are rewritten.
        table = self._warehouse.ledger
        parts = table.changed_parts(since=self._ledger_version)
        results = self._report.files.filter(is_in("outcome", ATTEMPTED))
        table.replace_parts(
            parts, ledger.apply_load_results(table.read(parts), results)
        )

    def _decide(self, files: DataFrame) -> DataFrame:
        batches = self._warehouse.ledger.read()
        plan = checkpoint(ledger.plan_batches(landing.fingerprint(files), batches))
        unfinished = BatchSet(plan.filter("action = 'resume'"))
        resume_points = ledger.resume_points(
            unfinished.only(batches), unfinished.only(self._warehouse.records.read())
        )
        batch_id_expr = f"coalesce(batch_id, IF(complete, {ledger.NEW_BATCH_ID}, NULL))"
        return checkpoint(
            plan.join(
                resume_points.select("object_key", "last_row", "resumable"),
                "object_key",
                "left",
            )
            .fillna({"last_row": 1})
            .withColumns(
                {"outcome": F.expr(_EARLY_OUTCOME), "batch_id": F.expr(batch_id_expr)}
            )
        )

    def _outcomes(self, load_plan: DataFrame) -> DataFrame:
        is_valid = "verdict = 'ok'"
        parsed_outcomes = csv_exports.file_shapes(self._spans).selectExpr(
            "object_key",
            "batch_id",
            f"IF({is_valid}, IF(action = 'load', 'loaded', 'resumed'), 'failed') AS outcome",
            f"IF({is_valid}, 'loaded', 'failed') AS status",
            f"IF({is_valid}, n_records, NULL) AS rows_loaded",
            f"IF({is_valid}, greatest(n_records + 1 - last_row, 0), NULL) AS rows_added",
            _OUTCOME_MESSAGE.format(reason="verdict", bad_row="first_bad_row"),
            "action = 'load' AS is_new",
        )
        early_outcomes = load_plan.filter("outcome IS NOT NULL").selectExpr(
            "object_key",
            "batch_id",
            "outcome",
            "ledger_status AS status",
            _OUTCOME_MESSAGE.format(reason="outcome", bad_row="NULL"),
        )
        return parsed_outcomes.unionByName(early_outcomes, allowMissingColumns=True)


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
    retries: int = 3,
) -> LoadReport:
    """Run a ``LoadJob``, retrying for the remaining files if one disappears before its records are stored."""
    try:
        return LoadJob(warehouse, files, requests, defaults).run()
    except PySparkException as exc:
        if not retries or csv_exports.FILE_MISSING_MESSAGE not in str(exc):
            raise
    return load_files(warehouse, files, requests, defaults, retries - 1)


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    *,
    uploads: DataFrame | None = None,
    delimiter: str = ",",
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
) -> LoadReport:
    """Load every export in a landing folder. Invalid files are reported and do not block the others.

    ``uploads`` provides per-file metadata: object key, delimiter, expected size, upload time
    and request id. ``requests`` provides the metadata of those export requests. ``delimiter``
    and ``defaults`` are the fallbacks for missing values.
    """
    files = landing.list_landed_files(warehouse.spark, folder, uploads, delimiter)
    return load_files(warehouse, files, requests, defaults)


def ingest_named(
    warehouse: Warehouse,
    base_path: str,
    object_keys: Sequence[str] | DataFrame,
    *,
    uploads: DataFrame | None = None,
    delimiter: str = ",",
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
) -> LoadReport:
    """Load or retry exports by object key, without listing the folder or object store.

    A key without a file is reported as ``missing``. See ``ingest_folder`` for the options.
    """
    if not isinstance(object_keys, DataFrame):
        arrow_keys = pa.table({"object_key": pa.array(object_keys, pa.string())})
        object_keys = warehouse.spark.createDataFrame(arrow_keys)
    keys = object_keys.select("object_key")
    notifications = (
        keys if uploads is None else keys.join(uploads, "object_key", "left")
    )
    return load_files(
        warehouse,
        landing.files_from_notifications(notifications, base_path, delimiter),
        requests,
        defaults,
    )
