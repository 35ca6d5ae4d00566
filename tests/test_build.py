"""Tests for the data quality gate, the end-to-end pipeline and the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lanewise import cli
from lanewise.models import gold
from lanewise.models.fields import TEST_FILES
from lanewise.plans import queries
from lanewise.plans.build import BuildOptions, build
from tests.awkward import csv_bytes
from tests.builders import (
    HOUR,
    MONDAY,
    batch,
    facts,
    make_reading,
    sources,
    collect_sorted,
    utc,
    write_tables,
)
from tests.comparison import PlainSql, assert_same_rows


def test_no_test_file_check_uses_configured_exclusions(spark, warehouse):
    test_delivery = (batch("trial", file_name=TEST_FILES[0]), [make_reading()])
    source_dfs = sources(
        spark, test_delivery, (batch("other"), [make_reading(MONDAY + HOUR)])
    )
    assert build(warehouse, *source_dfs, BuildOptions(excluded_files=())).succeeded
    report = build(warehouse, *source_dfs, BuildOptions(excluded_files=["other.csv"]))
    assert collect_sorted(
        report.tests.filter("NOT passed"), "check_name", "n_failures"
    ) == [("no_test_file", 1)]


def test_explore_writes_all_rows_to_output(spark, warehouse, tmp_path):
    daily_df = gold.daily_total(facts(spark, [make_reading()])).drop("site_id")
    warehouse.daily_total.replace(
        daily_df.selectExpr("*", "explode(sequence(1, 6000)) AS site_id")
    )
    args = [
        "daily_total",
        "total_flow",
        "--by",
        "site_id",
        "--output",
        str(tmp_path / "all"),
    ]
    assert cli.main(["explore", warehouse.root, *args], spark) == 0
    assert collect_sorted(spark.read.parquet(args[-1]), "position", "site_id") == [
        (n, n) for n in range(1, 6001)
    ]


def test_end_to_end_pipeline_matches_reference_sql(
    spark, awkward_dir, awkward_sql, tmp_path
):
    ledger = awkward_sql.query("""
        SELECT b.* REPLACE (coalesce(e.status, b.status) AS status)
        FROM (SELECT * FROM ingestion_batches UNION ALL BY NAME SELECT * FROM register_batches) b
        LEFT JOIN ingest_exports e USING (object_key)
    """)
    new_records = awkward_sql.query("""
        SELECT batch_id, source_row_number, headers, cells
        FROM csv_scan JOIN ingest_exports USING (object_key)
        WHERE source_row_number > 1 + rows_loaded - rows_added
    """).to_pylist()
    for row in new_records:
        row.update(
            payload=json.dumps(dict(zip(row["headers"], row["cells"]))),
            ingested_at=utc("2025-05-01"),
        )
    records = awkward_sql["raw_records"].to_pylist() + new_records
    expected = PlainSql(
        write_tables(
            tmp_path, ingestion_batches=ledger.to_pylist(), raw_records=records
        )
    )
    assert_same_rows(
        queries.exports_to_daily_kpis(spark, awkward_dir), expected["daily_total"]
    )


def test_cli_workflow_end_to_end(spark, warehouse, tmp_path, capsys):
    def run_cli(command: str, *args: object) -> int:
        return cli.main([command, warehouse.root, *map(str, args)], spark)

    def query_total_flow(output_path: Path) -> list[tuple]:
        assert (
            run_cli(
                "explore",
                "daily_total",
                "total_flow",
                "--by",
                "site_id",
                "--output",
                output_path,
            )
            == 0
        )
        return collect_sorted(
            spark.read.parquet(str(output_path)), "site_id", "total_flow"
        )

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_bytes(
        csv_bytes([make_reading(site_index=None, kanaal=1)], ";")
    )
    (landing_dir / "b.csv").write_bytes(
        csv_bytes([make_reading(MONDAY + HOUR, flow_raw=50)], ";")
    )
    assert (
        run_cli(
            "run", landing_dir, "--delimiter", ";", "--header", "kanaal", "site_index"
        )
        == 0
    )
    assert query_total_flow(tmp_path / "before") == [("A", 150)]

    assert (
        run_cli(
            "withdraw",
            warehouse.ledger.read().filter("file_name = 'b.csv'").first().batch_id,
        )
        == 0
    )
    assert run_cli("backfill", "2025-01-01", "2025-01-31") == 0
    assert query_total_flow(tmp_path / "after") == [("A", 100)]
    assert run_cli("archive") == run_cli("compact") == run_cli("audit") == 0

    assert (
        run_cli("sql", "SELECT concat('flow=', int(flow_sum)) FROM gold_daily_total")
        == 0
    )
    assert "flow=100" in capsys.readouterr().out

    (landing_dir / "empty.csv").touch()
    assert run_cli("ingest", landing_dir, "--delimiter", ";") == 1
    assert "The file has no header." in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run_cli("explore", "daily_total", "profit")


def test_cli_runs_builtin_job(spark, awkward_dir, capsys):
    assert cli.main(["query", "resume_points", awkward_dir], spark) == 0
    assert "resumable" in capsys.readouterr().out
