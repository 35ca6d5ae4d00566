"""Warehouse operations: recovery from a failed quality gate, published editions, backups and maintenance."""

import duckdb
import pyarrow.parquet as pq
import pytest

from lanewise import cli
from lanewise.plans import queries
from lanewise.plans.build import BuildOptions, build, publish_views
from lanewise.plans.editions import LAYERS, publish, read_published
from lanewise.plans.maintenance import maintain
from lanewise.plans.recovery import recover, get_quarantined_rows
from lanewise.quality.rules import RAW_KEY, raw_key_report
from lanewise.sources import schemas
from lanewise.sources.warehouse import Warehouse
from tests.builders import (
    HOUR,
    MONDAY,
    Stopped,
    batch,
    make_df,
    make_reading,
    sources,
    collect_sorted,
)
from tests.comparison import assert_same_rows

INITIAL_BATCH = (
    batch("first"),
    [make_reading(flow_raw=1), make_reading(MONDAY + 24 * HOUR, flow_raw=10)],
)
CORRECTION_BATCH = (batch("correction", "2025-03-01"), [make_reading(flow_raw=2)])


def deliver(warehouse: Warehouse, *batches) -> None:
    records_df, ledger_df = sources(warehouse.spark, *batches)
    warehouse.records.append(records_df)
    warehouse.ledger.append(ledger_df.filter("batch_id <> 'orphan'"))


def rebuild(warehouse: Warehouse, **options):
    return build(
        warehouse,
        warehouse.records.read(),
        warehouse.ledger.read(),
        BuildOptions(**options),
    )


def test_recovery_resumes_after_interruptions_and_excludes_quarantined_batches(
    spark, warehouse, stop_before
):
    bad_batch = (
        batch("bad", "2025-03-01"),
        [
            make_reading(flow_raw=5),
            make_reading(site_id="", minutes=0),
            make_reading(flow_raw="?"),
        ],
    )
    deliver(
        warehouse,
        INITIAL_BATCH,
        bad_batch,
        (batch("odd", status="Loaded"), []),
        (batch("orphan"), [make_reading()]),
    )
    assert not rebuild(warehouse, gate=False).succeeded
    for table in ("silver/measurements", "gold/hourly_facts"):
        stop_before(table)
        with pytest.raises(Stopped):
            recover(warehouse)
    assert cli.main(["recover", warehouse.root], spark) == 0

    assert collect_sorted(recover(warehouse).batches) == [
        ("bad", "bad_measurements", 1, 3, 2, 0, 0),
        ("first", None, 0, 0, 2, 2, 2),
        ("odd", "unknown_status", 0, 0, 0, 0, 0),
        ("orphan", "unlisted", 0, 1, 0, 0, 0),
    ]
    assert get_quarantined_rows(warehouse, warehouse.records.read()).count() == 4
    assert collect_sorted(warehouse.daily_total.read(), "flow_sum") == [(1,), (10,)]
    assert rebuild(warehouse, full_refresh=True).succeeded
    publish_views(warehouse)
    assert (
        collect_sorted(spark.table("silver_staged_records"), "batch_id")
        == [("first",)] * 2
    )


def test_publish_is_atomic_for_external_readers(spark, warehouse, stop_before):
    def read_published_flow_sum() -> int:
        (folders,) = duckdb.sql(
            f"SELECT folders FROM '{warehouse.root}/editions/*.json' WHERE name = 'daily_total' ORDER BY -edition"
        ).fetchall()[0]
        file_patterns = [
            f"{folder.removeprefix('file:')}/*.parquet" for folder in folders
        ]
        return duckdb.read_parquet(file_patterns).sum("flow_sum").fetchall()[0][0]

    deliver(warehouse, INITIAL_BATCH)
    assert cli.main(["publish", warehouse.root], spark) == 0
    deliver(warehouse, CORRECTION_BATCH)
    stop_before("editions")
    with pytest.raises(Stopped):
        publish(warehouse)
    assert maintain(warehouse, warehouse.daily_total) == []
    assert read_published_flow_sum() == 11
    assert (
        read_published(spark.newSession(), warehouse.root)["bronze.raw_records"].count()
        == 2
    )

    assert publish(warehouse) == 2
    assert read_published_flow_sum() == 12
    gold_tables = read_published(spark.newSession(), warehouse.root, ["gold"])
    assert all(
        "/gold/" in file for df in gold_tables.values() for file in df.inputFiles()
    )
    assert collect_sorted(
        gold_tables["gold.hourly_facts"], "day(measure_date)", "flow"
    ) == [(6, 2), (7, 10)]
    assert gold_tables["gold.daily_category"].isEmpty()


def test_published_tables_match_reference_sql(warehouse, awkward_data, awkward_sql):
    publish(warehouse.adopt(awkward_data))
    for name, df in read_published(
        warehouse.spark, warehouse.root, ["silver", "gold"]
    ).items():
        assert_same_rows(df, awkward_sql[name.partition(".")[2]])


def test_publish_layers_reports_row_counts_for_both_editions(
    spark, awkward_dir, awkward_sql
):
    summary_df = queries.publish_layers(spark, awkward_dir)
    counts = {
        (edition, name): n
        for edition, name, n in collect_sorted(
            summary_df, "edition", "table_name", "n_rows"
        )
    }
    assert len(counts) == 20
    assert all(
        counts[2, name] == awkward_sql[name].num_rows
        for names in LAYERS.values()
        for name in names
    )
    assert counts[1, "hourly_facts"] == awkward_sql["facts_at_new_year"].num_rows


def test_maintenance_compacts_files_and_keeps_only_current_facts(
    spark, awkward_dir, awkward_sql
):
    report_df = queries.storage_maintenance(spark, awkward_dir)
    expected = awkward_sql.query("""
        SELECT measure_date, count(*) AS n_facts, count(DISTINCT batch_id) AS n_batches,
            (sum(flow) FILTER (flow_usable))::DECIMAL(28, 6) AS flow_sum, n_facts AS n_on_disk
        FROM hourly_facts GROUP BY measure_date
    """)
    assert_same_rows(report_df.drop("files_before", "files_after"), expected)
    assert collect_sorted(report_df, "max(files_before) > 1", "max(files_after)") == [
        (True, 1)
    ]


def test_detects_duplicate_row_numbers_that_mask_a_gap(spark, warehouse):
    row_numbers = {
        "sound": [2, 3],
        "masked": [2, 4, 4],
        "gap": [3],
        "low": [1, 3],
        "unlisted": [2, 2, 2],
    }
    raw_rows = [
        (batch_id, n, "{}") for batch_id in row_numbers for n in row_numbers[batch_id]
    ]
    warehouse.records.append(make_df(spark, raw_rows, schemas.RECORDS))
    warehouse.ledger.append(
        make_df(
            spark,
            list(map(batch, ["sound", "masked", "gap", "low", "empty"])),
            schemas.LEDGER,
        )
    )
    assert collect_sorted(
        raw_key_report(warehouse.records.read(), warehouse.ledger.read())
    ) == [
        ("empty", "loaded", 0, 0, 1, 0, True, False),
        ("gap", "loaded", 1, 0, 3, 1, False, False),
        ("low", "loaded", 2, 0, 3, 1, False, True),
        ("masked", "loaded", 3, 1, 4, 1, False, True),
        ("sound", "loaded", 2, 0, 3, 0, True, False),
        ("unlisted", None, 3, 1, 2, 0, False, False),
    ]
    assert RAW_KEY.offenders(warehouse.records.read()).count() == 5
    assert cli.main(["keys", warehouse.root], spark) == 1
