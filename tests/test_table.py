"""Tests for versioned table storage."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lanewise.operators.upsert import SchemaDiff
from lanewise.sources.folder import Folder
from lanewise.sources.table import NULL_DATE, Table
from tests.builders import make_df, collect_sorted

SCHEMA = "day date, key string, value int"
FIRST, SECOND = date(1, 1, 1), date(2025, 1, 2)
ROWS = [(None, None, 0), (FIRST, "a", 1), (SECOND, None, 2), (SECOND, "b", 3)]


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "year=1", partition_by="day").replace(
        make_df(spark, ROWS, SCHEMA)
    )


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, table):
    updates_df = make_df(
        spark, [(None, None, 7), (SECOND, None, None), (SECOND, "c", 4)], SCHEMA
    )
    for _ in range(2):
        table.upsert(updates_df, ["day", "key"])
        assert collect_sorted(table.read()) == [
            (None, None, 7),
            (FIRST, "a", 1),
            (SECOND, None, None),
            (SECOND, "b", 3),
            (SECOND, "c", 4),
        ]
    assert table.changed_parts(since=1) == {NULL_DATE, "2025-01-02"}


def test_failed_write_preserves_existing_rows(spark, table):
    failing_df = table.read().selectExpr("day", "key", "int(raise_error(key)) AS value")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == ROWS


def test_emptying_partition_preserves_reader_snapshot(spark, table):
    snapshot_df = table.read()
    table.upsert(
        make_df(spark, [(FIRST, "a", -1)], SCHEMA), ["day", "key"], keep="value >= 0"
    )
    assert table.version().parts.keys() == {NULL_DATE, "2025-01-02"}
    assert collect_sorted(snapshot_df) == ROWS
    partition_dir, empty_write_dir = sorted(
        Path(folder).name for folder in table.superseded_folders()
    )
    assert partition_dir == "day=0001-01-01" and empty_write_dir.startswith("write=")
    assert table.replace(snapshot_df.limit(0)).read().dtypes == snapshot_df.dtypes


def test_schema_evolution_applies_to_all_partitions(spark, table):
    updates_df = make_df(
        spark, [(SECOND, 0.5, "new")], "day date, value double, note string"
    )
    with pytest.raises(ValueError, match="sync_columns"):
        table.replace_parts(["2025-01-02"], updates_df)
    table.upsert(updates_df, ["day"])
    assert table.read().dtypes == updates_df.dtypes
    assert collect_sorted(table.read()) == [
        (None, 0.0, None),
        (FIRST, 1.0, None),
        (SECOND, 0.5, "new"),
    ]

    schema_diff = table.sync_columns(make_df(spark, [], SCHEMA).schema)
    assert schema_diff == SchemaDiff(
        added=("key",), dropped=("note",), retyped=("value",)
    )
    assert collect_sorted(table.read(), "key") == [(None,)] * 3


def test_replace_parts_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="2025-01-02"):
        table.replace_parts(["0001-01-01"], make_df(spark, [(SECOND, "x", 1)], SCHEMA))


def test_named_append_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path, schema="id bigint")
    assert collect_sorted(table.read()) == []
    for part_name in ("one", "two", "two"):
        table.append(spark.range(1), part_name)
    assert collect_sorted(Table(spark, tmp_path).read()) == [(0,), (0,)]


def test_compaction_preserves_rows_and_latest_part(spark, tmp_path):
    table = Table(spark, tmp_path)
    for run_number in range(4):
        table.append(
            spark.range(run_number, run_number + 1), f"run {run_number}", run=run_number
        )
    table.compact()
    assert list(table.version().parts)[1:] == ["run 3"]
    assert table.version().notes == {"run": 3}
    assert collect_sorted(table.read()) == [(0,), (1,), (2,), (3,)]


def test_free_superseded_deletes_only_folders_from_current_run(spark, table, tmp_path):
    previous_run_dir = tmp_path / "year=1" / "data" / "write=w0"
    previous_run_dir.mkdir()
    with pytest.raises(PySparkException):
        table.replace(
            make_df(spark, ROWS, SCHEMA).selectExpr(
                "day", "key", "int(raise_error(key)) AS value"
            )
        )
    for value in (8, 9):
        table.upsert(make_df(spark, [(FIRST, "a", value)], SCHEMA), ["day", "key"])
    table.free_superseded(history=1)
    assert collect_sorted(table.read_all_files().filter("key = 'a'"), "value") == [
        (8,),
        (9,),
    ]
    table.free_superseded()
    assert collect_sorted(table.read_all_files().drop("file")) == collect_sorted(
        table.read()
    )
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        previous_run_dir.name
    ]


def test_compaction_merges_small_partition_files_once(spark, table, setting):
    setting("spark.sql.files.maxRecordsPerFile", 1)
    table.replace(table.read())
    setting("spark.sql.files.maxRecordsPerFile", 0)
    for _ in range(2):
        table.compact()
        assert (table.version().number, table.changed_parts(since=2)) == (
            3,
            {"2025-01-02"},
        )
    assert len(table.read().inputFiles()) == 3
    assert collect_sorted(table.read()) == ROWS


def test_version_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "other")
    assert folder.read_text("1.json") == "é"
