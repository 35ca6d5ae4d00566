"""Helpers for reading a directory in micro-batches and starting ``foreachBatch`` queries."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewise.session import job_folder
from lanewise.sources.folder import zstd_writer
from lanewise.sources.table import Table
from lanewise.sources.warehouse import Warehouse

HISTORY_SETTING = "spark.lanewise.streamHistory"
DEFAULT_HISTORY = 10

_MAX_FILE_AGE = "3650000d"


def file_stream(
    spark: SparkSession, source_dir: str, schema: str, files_per_increment: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using an explicit schema.

    Files of any age are read; by default Spark ignores those more than a week older than the newest.
    """
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_increment, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(str(source_dir))


def replay(
    spark: SparkSession, path: str, schema: str, n_micro_batches: int
) -> DataFrame:
    """Replay a stored table as a stream that delivers all its rows over several micro-batches.

    A micro-batch consists of whole files, so a table with too few is first copied into more files.
    """
    df = spark.read.schema(schema).parquet(path)
    n_files = len(df.inputFiles())
    if n_files <= n_micro_batches**2:
        path = job_folder(spark, "replay")
        rows_per_file = math.ceil(
            df.count() / (n_micro_batches * spark.sparkContext.defaultParallelism)
        )
        zstd_writer(df).option("maxRecordsPerFile", rows_per_file).parquet(path)
        n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return file_stream(
        spark, path, schema, max(math.ceil(n_files / n_micro_batches), 1)
    )


def start(
    warehouse: Warehouse,
    stream_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    sink_tables: Sequence[Table],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint for ``stream_name``.

    ``every`` is a trigger interval such as ``"1 minute"``. Without one, the query processes the available
    data and stops. After each micro-batch, it deletes superseded directories that this run created in
    ``sink_tables``, retaining the last ``spark.lanewise.streamHistory`` versions and the current edition.
    """
    history = int(warehouse.spark.conf.get(HISTORY_SETTING, str(DEFAULT_HISTORY)))

    def process_and_vacuum(micro_batch_df: DataFrame, epoch_id: int) -> None:
        batch_handler(micro_batch_df, epoch_id)
        for table in sink_tables:
            table.free_superseded(history, warehouse.published_folders())

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", warehouse.stream_progress(stream_name))
        .foreachBatch(process_and_vacuum)
        .trigger(**trigger)
        .start()
    )
