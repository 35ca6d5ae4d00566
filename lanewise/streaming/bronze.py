"""Streaming ingestion of export files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.ingest.ledger import RequestDefaults
from lanewise.ingest.loader import load_files
from lanewise.operators.lineage import checkpoint_with_metrics
from lanewise.sources.landing import files_from_notifications, list_landed_files
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.increments import start

_FILE_VERSION_KEY = ["file", "n_bytes", "modified_at"]


def watch_folder(
    warehouse: Warehouse, landing_dir: str, *, every: str | None = None, **load_options
) -> StreamingQuery:
    """Poll a landing directory at an interval, or once, calling ``ingest_new_files`` each time.

    Spark's file source skips empty files and names that begin with a dot or underscore, so the
    stream only acts as a timer and files are listed the same way as in a batch load.
    """
    rate_reader = warehouse.spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )

    def poll_landing_dir(_: DataFrame, epoch_id: int) -> None:
        ingest_new_files(warehouse, landing_dir, **load_options)

    return start(
        warehouse,
        "landing",
        rate_reader.load(),
        poll_landing_dir,
        [warehouse.ledger],
        every,
    )


def ingest_new_files(
    warehouse: Warehouse,
    landing_dir: str,
    *,
    uploads: DataFrame | None = None,
    delimiter: str = ",",
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
) -> None:
    """Ingest files that are new or modified since the last poll, regardless of age.

    Files must arrive atomically, by a rename from outside the directory. Marking them as seen is the
    last step, so the next poll retries an interrupted one. Results are appended to the load reports.
    """
    files_df = list_landed_files(warehouse.spark, landing_dir, uploads, delimiter)
    new_files_df, metrics = checkpoint_with_metrics(
        files_df.join(warehouse.seen_files.read(), _FILE_VERSION_KEY, "left_anti"),
        n="count(*)",
    )
    if metrics["n"]:
        report = load_files(warehouse, new_files_df, requests, defaults)
        warehouse.load_reports.append(
            report.files, f"look-{warehouse.seen_files.version().number}"
        )
        warehouse.seen_files.append(new_files_df.select(*_FILE_VERSION_KEY))


def stream_exports(
    warehouse: Warehouse,
    landing_dir: str,
    uploads: DataFrame,
    *,
    delimiter: str = ",",
    requests: DataFrame | None = None,
    defaults: RequestDefaults | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest files from a landing directory as notifications arrive on the ``uploads`` stream.

    The directory is never listed. Each file's result, success or failure, is appended to the
    warehouse's load reports.
    """

    def ingest_notified_files(notifications_df: DataFrame, epoch_id: int) -> None:
        files_df = files_from_notifications(notifications_df, landing_dir, delimiter)
        report = load_files(warehouse, files_df, requests, defaults)
        warehouse.load_reports.append(report.files, f"increment-{epoch_id}")

    return start(
        warehouse, "exports", uploads, ingest_notified_files, [warehouse.ledger], every
    )
