"""Computing rows once, into the shared folder, where they outlive any executor."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.session import job_folder, shared_folder
from lanewise.sources.folder import Folder, zstd_writer


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute rows now, for steps that read them more than once."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, **totals: str) -> tuple[DataFrame, dict]:
    """Checkpoint rows, and take the given aggregates of them in the same pass."""
    seen = Observation()
    return checkpoint(rows.observe(seen, *named(**totals))), seen.get


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, as Parquet: later steps read only their columns and know the true size.

    The files last until the application ends.
    """
    folder = job_folder(rows.sparkSession, "step")
    rows.write.parquet(folder)
    Folder(rows.sparkSession, folder).remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def saved_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``save``, for large rows: their new folder is removed when the block ends."""
    folder = Folder(rows.sparkSession, job_folder(rows.sparkSession, "step"))
    try:
        zstd_writer(rows).parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove(folder.path)


def materialize_columns(rows: DataFrame, columns: Collection[str]) -> DataFrame:
    """``save`` only some columns. Plans may still name the others, but fail if they really read one."""
    others = {
        field.name: F.raise_error(F.lit(f"{field.name} was not saved.")).cast(
            field.dataType
        )
        for field in rows.schema
        if field.name not in columns
    }
    return materialize(rows.drop(*others)).withColumns(others)


def materialize_iteration(rows: DataFrame, **totals: str) -> tuple[DataFrame, dict]:
    """Like ``checkpoint_with_totals``, for the state of a loop that joins it to itself.

    A checkpoint inherits its plan's size estimate, which every self-join squares. Parquet
    gives the next iteration the true size, and so the right join strategy.
    """
    seen = Observation()
    return materialize(rows.observe(seen, *named(**totals))), seen.get
