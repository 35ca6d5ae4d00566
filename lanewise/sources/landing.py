"""List, fingerprint and unpack export files in the landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lanewise.functions.expressions import literal, named
from lanewise.operators.lineage import checkpoint
from lanewise.operators.ranking import latest
from lanewise.operators.upsert import conform_to_schema
from lanewise.session import BYTES_PER_TASK, job_folder, task_count
from lanewise.sources import file_tasks, schemas
from lanewise.sources.file_tasks import run_tasks
from lanewise.sources.folder import Folder
from lanewise.sources.stores import to_store_uri

# Object keys are free text and may be unsafe as paths, so name unpacked files by the key's hash.
UNPACKED_FILE = (
    "concat(left(sha2(object_key, 256), 2), '/', sha2(object_key, 256), '.csv') AS file"
)

_LISTING_COLUMNS = ["file", "listed_bytes", "modified_at"]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list all files, including empty ones, with their size and modification time.

    A single task lists the top of the tree, then the remaining subfolders are listed in parallel.
    """
    landing_expr = literal(to_store_uri(spark, folder))
    n_tasks = task_count(spark)

    def list_entries(folders_df: DataFrame, stop_at: int | None) -> DataFrame:
        tasks_df = folders_df.selectExpr(
            f"{landing_expr} AS landing",
            "folder",
            f"int({literal(stop_at)}) AS stop_at",
        )
        result_ddl = (
            "subfolder string, file string, listed_bytes bigint, modified_at timestamp"
        )
        return run_tasks(
            tasks_df, file_tasks.list_folder, ["folder", "stop_at"], result_ddl
        )

    top_level_df = checkpoint(
        list_entries(spark.sql("SELECT '' AS folder"), 4 * n_tasks)
    )
    subfolders_df = top_level_df.filter("file IS NULL").selectExpr(
        "subfolder AS folder"
    )
    nested_df = list_entries(subfolders_df.repartition(n_tasks, "folder"), None)
    return (
        top_level_df.filter("file IS NOT NULL")
        .select(*_LISTING_COLUMNS)
        .unionByName(nested_df.select(*_LISTING_COLUMNS))
    )


def list_landed_files(
    spark: SparkSession,
    folder: str,
    uploads: DataFrame | None = None,
    delimiter: str = ",",
) -> DataFrame:
    """Return one row per file currently in the folder, enriched with metadata from ``uploads``.

    A file with no match in ``uploads`` uses its path as the object key, its modification time
    as the upload time, a null request ID, and the given delimiter.
    """
    files_df = list_files(spark, folder)
    if uploads is None:
        uploads = spark.read.schema(schemas.UPLOADS).parquet().limit(0)
    enriched_df = files_df.join(
        _deduplicate_uploads(uploads), "file", "left"
    ).selectExpr(
        "coalesce(object_key, file) AS object_key",
        "request_id",
        "coalesce(size_bytes, listed_bytes) AS size_bytes",
        "coalesce(uploaded_at, modified_at) AS uploaded_at",
        "listed_bytes AS n_bytes",
        "modified_at",
        *_file_source_columns(spark, folder, delimiter),
    )
    return checkpoint(enriched_df)


def files_from_notifications(
    uploads: DataFrame, folder: str, delimiter: str = ","
) -> DataFrame:
    """Build the input for ``fingerprint`` from upload notifications, without listing the folder.

    Only ``object_key`` is required. The upload time defaults to the current timestamp.
    """
    source_columns = _file_source_columns(uploads.sparkSession, folder, delimiter)
    uploaded_at_expr = "coalesce(uploaded_at, current_timestamp()) AS uploaded_at"
    return checkpoint(
        _deduplicate_uploads(uploads).selectExpr(
            "object_key", "request_id", "size_bytes", uploaded_at_expr, *source_columns
        )
    )


def _deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    notifications_df = conform_to_schema(uploads, StructType.fromDDL(schemas.UPLOADS))
    return latest(notifications_df, ["object_key"], ["uploaded_at"]).selectExpr(
        "* EXCEPT (file)", "coalesce(file, object_key) AS file"
    )


def _file_source_columns(spark: SparkSession, folder: str, delimiter: str) -> list[str]:
    return [
        f"{literal(to_store_uri(spark, folder))} AS landing",
        "file",
        f"coalesce(field_delimiter, {literal(delimiter)}) AS field_delimiter",
    ]


def fingerprint(files_df: DataFrame) -> DataFrame:
    """Add ``checksum_sha256``, ``n_bytes`` and ``complete`` (readable and of the expected size).

    Files are hashed in parallel. SHA-256 cannot be parallelized within a file, so each is streamed.
    ``n_bytes`` is null for missing files.
    """
    size_column = "n_bytes" if "n_bytes" in files_df.columns else "size_bytes"
    capped_bytes_expr = f"sum(least(coalesce({size_column}, 0), {BYTES_PER_TASK}))"
    n_tasks = task_count(
        files_df.sparkSession, files_df.selectExpr(capped_bytes_expr).first()[0] or 0
    )
    repartitioned_df = files_df.drop("n_bytes").repartition(n_tasks, "file")
    checksums_df = run_tasks(
        repartitioned_df,
        file_tasks.checksum,
        ["file"],
        "checksum_sha256 string, n_bytes bigint",
    )
    is_complete = (
        "checksum_sha256 IS NOT NULL AND n_bytes = coalesce(size_bytes, n_bytes)"
    )
    return checksums_df.selectExpr("*", f"{is_complete} AS complete")


def find_duplicate_files(fingerprints_df: DataFrame) -> DataFrame:
    """For each file, return the number of files with its checksum and the earliest upload's object key."""
    files_df = checkpoint(
        fingerprints_df.select(
            "object_key", "checksum_sha256", "n_bytes", "complete", "uploaded_at"
        )
    )
    checksum_stats_df = files_df.groupBy("checksum_sha256").agg(
        *named(
            n_copies="count(*)",
            first_key="min(struct(uploaded_at, object_key)).object_key",
        )
    )
    return files_df.join(checksum_stats_df, "checksum_sha256", "left").select(
        "object_key", "checksum_sha256", "n_bytes", "complete", "n_copies", "first_key"
    )


def unpack(export_files: DataFrame, folder: str | None = None) -> tuple[str, DataFrame]:
    """Write each row as a file in a landing folder (new by default); return the folder and upload metadata."""
    spark = export_files.sparkSession
    folder = folder or job_folder(spark, "landing")
    files_df = export_files.selectExpr("*", UNPACKED_FILE)
    tasks_df = files_df.selectExpr(
        f"{literal(to_store_uri(spark, folder))} AS landing", "file", "content"
    )
    Folder(spark, folder).create()
    run_tasks(
        tasks_df, file_tasks.write_file, ["file", "content"], "written boolean"
    ).count()
    return folder, files_df.drop("content")
