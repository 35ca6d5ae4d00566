"""Built-in job discovery. A job takes a SparkSession and a dataset folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from functools import cache, wraps
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lanewise.session import size_tasks
from lanewise.sources.dataset import Dataset

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "models",
    "plans",
    "metrics",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return each package's public ``queries`` functions by name, wrapped in ``with_sized_tasks``."""
    modules = (import_module(f"lanewise.{package}.queries") for package in PACKAGES)
    return {
        name: with_sized_tasks(job)
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


@cache
def with_sized_tasks(job: Job) -> Job:
    """Wrap a job so that it first tunes the session for the dataset size with ``size_tasks``."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        size_tasks(spark, Dataset(spark, data_dir).n_bytes("raw_records"))
        return job(spark, data_dir, *args, **kwargs)

    return wrapper
