"""The shared checkpoint directory and the library's Spark session defaults."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from lanewise.session import CHECKPOINT_SETTING, shared_folder, apply_session_defaults
from lanewise.sources.dataset import Dataset
from lanewise.sources.warehouse import Warehouse


def make_mock_session(master: str, settings: dict) -> Mock:
    """Return a mock Spark session with no checkpoint directory set."""
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///scratch"})
    assert shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_mock_session(master, {}))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(shared_folder(make_mock_session("local[2]", {}))).parent == tmp_path


def test_session_defaults_do_not_override_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "7m")
    apply_session_defaults(session)
    assert session.conf.get("spark.sql.files.openCostInBytes") == "7m"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_session_defaults_are_not_applied_implicitly(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Warehouse(session, tmp_path).adopt(Dataset(session, tmp_path))
    assert session.conf.getAll == original_conf
