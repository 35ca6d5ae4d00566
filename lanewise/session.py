"""Spark session setup and tuning, and the shared working directory for jobs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BYTES_PER_TASK = 64 * 1024 * 1024
# Compressed records expand about 20x in memory, so keep input splits small.
SPLIT_BYTES = 16 * 1024 * 1024

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Runs repeat the same plans, so cache generated code and share it with streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Windows stay open for arbitrarily late corrections, so store their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI. The library also works with any other session."""
    builder = SparkSession.builder.appName("lanewise")
    if master:
        builder = builder.master(master)
    return apply_session_defaults(
        builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply this workload's defaults to any settings that are not already configured.

    These only affect partitioning and parallelism, never query results.
    """
    defaults = {
        # Payloads are expensive to parse and compress 20x (duplicates far more). Many small
        # splits prevent a single task from getting most of the rows.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.files.minPartitionNum": str(
            8 * spark.sparkContext.defaultParallelism
        ),
        # Even a small shuffle may write a file to each of hundreds of date partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Discover date partitions with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_count(spark)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def size_tasks(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Scale the partition count, rather than partition size, with ``n_bytes`` of stored records.

    Spark's defaults give each task millions of records, causing sorts to spill. This is a no-op
    if the input fits in one split per core. Explicitly configured partition sizes are preserved.
    """
    n_splits = n_bytes // SPLIT_BYTES
    if n_splits <= spark.sparkContext.defaultParallelism:
        return spark
    partition_sizes = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SPLIT_BYTES,
    }
    for key, size in partition_sizes.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    # Start with many shuffle partitions; AQE coalesces them up to the advisory size.
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    n_partitions = spark.conf.get(initial_partitions_key, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    spark.conf.set(initial_partitions_key, max(int(n_partitions), 4 * n_splits))
    return spark


def task_count(spark: SparkSession, n_bytes: int = 0) -> int:
    """Return the task count for work that Spark cannot size itself, such as ``n_bytes`` of files."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(
        spark.sparkContext.defaultParallelism,
        int(shuffle_partitions or 1),
        n_bytes // BYTES_PER_TASK,
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, enabling checkpointing there if needed.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only local sessions fall back
    to a temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="lanewise-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/lanewise/{prefix}-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently, at most ``at_once`` if set, and return their results."""
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
