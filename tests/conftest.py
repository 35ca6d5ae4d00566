"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from lanewise.models.layers import Layers
from lanewise.session import build_session
from lanewise.sources.folder import Folder
from lanewise.sources.warehouse import Warehouse
from tests import awkward
from tests.builders import Stopped
from tests.comparison import PlainSql

JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            # Use a DST zone that is neither UTC nor the data's own to expose reliance on the session time zone.
            "spark.sql.session.timeZone": "Europe/Lisbon",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    return PlainSql(sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir):
    return PlainSql(awkward_dir)


@pytest.fixture
def awkward_data(spark, awkward_dir):
    return Layers(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def setting(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_before(monkeypatch):
    """Inject a one-time job failure after a table's data is written but before it is committed."""
    original_create_text = Folder.create_text
    pending_failures = []

    def create_text_or_fail(folder, name, text):
        if pending_failures and folder.path.endswith(pending_failures[0]):
            raise Stopped(pending_failures.pop(0))
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)
    return pending_failures.append
