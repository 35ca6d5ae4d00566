"""Tests that incremental runs and repairs match a full rebuild, regardless of where they are interrupted."""

from datetime import date

import pytest

from lanewise.models import gold, silver
from lanewise.plans.incremental import (
    from_raw,
    from_silver,
    refresh_daily,
    refresh_facts,
    refresh_silver,
)
from lanewise.plans.repair import backfill, withdraw_batches
from lanewise.sources.table import BUCKETS_SETTING
from lanewise.sources.warehouse import Warehouse
from tests.builders import (
    HOUR,
    MONDAY,
    Stopped,
    batch,
    make_reading,
    sources,
    collect_sorted,
)
from tests.comparison import assert_same_rows

TUESDAY = MONDAY + 24 * HOUR
WEDNESDAY = MONDAY + 48 * HOUR
GOLD_TABLES = ("hourly_facts", "daily_total", "daily_category", "daily_quality")


@pytest.fixture(scope="module")
def history(spark):
    return sources(
        spark,
        (
            batch("first", "2025-02-01"),
            [make_reading(flow_raw=1), make_reading(flow_raw="unreadable")],
        ),
        (
            batch("second", "2025-02-02"),
            [make_reading(flow_raw=2), make_reading(TUESDAY, vehicle_category="long")],
        ),
        (
            batch("third", "2025-02-03"),
            [
                make_reading(flow_raw=-1),
                make_reading(WEDNESDAY),
                make_reading(period_start=""),
            ],
        ),
        (
            batch("unfinished", "2025-02-04", status="loading"),
            [make_reading(flow_raw=4)],
        ),
    )


@pytest.fixture(scope="module")
def measured(spark, history, tmp_path_factory):
    table = Warehouse(spark, tmp_path_factory.mktemp("silver")).measurements
    return table.replace(silver.measurements(*history)).read()


def of(df, *batch_ids):
    return df.filter(df.batch_id.isin(*batch_ids))


def refresh_gold(warehouse, measurements_df, *batch_ids, **options):
    batches_df = of(measurements_df, *batch_ids).select("batch_id").distinct()
    refresh_facts(warehouse, from_silver(measurements_df), batches_df, **options)
    refresh_daily(warehouse)


def assert_gold_matches_full_rebuild(warehouse, measurements_df):
    facts_df = gold.hourly_facts(measurements_df).checkpoint()
    for table_name in GOLD_TABLES:
        expected_df = (
            facts_df
            if table_name == "hourly_facts"
            else getattr(gold, table_name)(facts_df)
        )
        assert_same_rows(
            warehouse.gold_table(table_name).read().drop("last_run"), expected_df
        )


def get_gold_versions(warehouse) -> list[int]:
    return [
        warehouse.gold_table(table_name).version().number for table_name in GOLD_TABLES
    ]


def test_silver_processes_each_batch_exactly_once_despite_interruptions(
    warehouse, history, measured, stop_before
):
    records_df, ledger_df = history
    refresh_silver(warehouse, records_df, of(ledger_df, "third"))
    initial_partitions = warehouse.measurements.version().parts
    for table_name in ("silver/measurements", "silver/quarantine", "silver/batches"):
        stop_before(table_name)
        with pytest.raises(Stopped):
            refresh_silver(warehouse, records_df, of(ledger_df, "first"))
    refresh_silver(warehouse, records_df, ledger_df)

    committed_version = warehouse.measurements.version()
    assert initial_partitions.items() <= committed_version.parts.items()
    assert_same_rows(warehouse.measurements.read().drop("added_in_run"), measured)
    assert collect_sorted(
        warehouse.quarantine.read(), "batch_id", "source_row_number"
    ) == [("first", 3)]
    refresh_silver(warehouse, records_df, ledger_df)
    assert warehouse.measurements.version() == committed_version

    refresh_silver(warehouse, records_df, of(ledger_df, "second"), full_refresh=True)
    assert (
        collect_sorted(warehouse.measurements.read(), "batch_id", "added_in_run")
        == [("second", 3)] * 2
    )
    assert warehouse.quarantine.read().isEmpty()


def test_compaction_after_interrupted_run_creates_no_duplicates(
    warehouse, history, measured, stop_before
):
    records_df, ledger_df = history
    for batch_id in ("first", "second"):
        refresh_silver(warehouse, records_df, of(ledger_df, batch_id))
    stop_before("silver/batches")
    with pytest.raises(Stopped):
        refresh_silver(warehouse, records_df, ledger_df)
    for table in warehouse.tables().values():
        table.compact()
    refresh_silver(warehouse, records_df, ledger_df)
    assert_same_rows(warehouse.measurements.read().drop("added_in_run"), measured)


def test_late_arriving_batch_does_not_overwrite_newer_facts(warehouse, measured):
    refresh_gold(warehouse, measured, "second")
    initial_version = warehouse.facts.version().number
    refresh_gold(warehouse, measured, "first", "second")
    assert warehouse.facts.changed_parts(initial_version) == {"2025-01-06"}
    assert warehouse.daily_category.changed_parts(1) == set()

    versions = get_gold_versions(warehouse)
    refresh_gold(warehouse, measured, "first", "second")
    assert get_gold_versions(warehouse) == versions
    assert_gold_matches_full_rebuild(warehouse, of(measured, "second"))

    refresh_gold(warehouse, measured, "first", full_refresh=True)
    assert_gold_matches_full_rebuild(warehouse, of(measured, "first"))


def test_gold_does_not_double_count_after_interruptions(
    warehouse, measured, stop_before
):
    refresh_gold(warehouse, measured)
    refresh_gold(warehouse, measured, "first")
    for table_name in ("gold/hourly_facts", "gold/batches", "gold/daily_total"):
        stop_before(table_name)
        with pytest.raises(Stopped):
            refresh_gold(warehouse, measured, "first", "second", "third")
    refresh_gold(warehouse, measured, "first", "second", "third")
    assert_gold_matches_full_rebuild(warehouse, measured)


def test_single_site_correction_rewrites_only_its_bucket(spark, warehouse, setting):
    setting(BUCKETS_SETTING, 4)
    readings = [
        make_reading(start, site_id=n) for n in range(20) for start in (MONDAY, TUESDAY)
    ]
    source_dfs = sources(
        spark,
        (batch("all"), readings),
        (batch("fix", "2025-03-01"), [make_reading(site_id=7, flow_raw=1)]),
    )
    measurements_df = silver.measurements(*source_dfs).checkpoint()
    refresh_gold(warehouse, measurements_df, "all")
    setting(BUCKETS_SETTING, 9)
    refresh_gold(warehouse, measurements_df, "all", "fix")
    for table in (warehouse.facts, warehouse.daily_total):
        assert (len(table.version().parts), len(table.changed_parts(since=1))) == (8, 1)
    assert_gold_matches_full_rebuild(warehouse, measurements_df)

    withdraw_batches(warehouse, measurements_df, of(measurements_df, "fix"))
    backfill(warehouse, measurements_df, TUESDAY.date(), TUESDAY.date())
    assert_gold_matches_full_rebuild(warehouse, of(measurements_df, "all"))


def test_backfill_overwrites_only_requested_dates(warehouse, measured, stop_before):
    refresh_gold(warehouse, measured, "second")
    backfill_args = (warehouse, of(measured, "third"), TUESDAY.date(), WEDNESDAY.date())
    stop_before("gold/daily_quality")
    with pytest.raises(Stopped):
        backfill(*backfill_args)
    backfill(*backfill_args)

    assert warehouse.facts.changed_parts(1) == {"2025-01-07", "2025-01-08"}
    assert_gold_matches_full_rebuild(
        warehouse, measured.filter("flow = 2 OR measure_date = '2025-01-08'")
    )
    with pytest.raises(ValueError, match="backwards"):
        backfill(warehouse, measured, date(2025, 2, 1), date(2025, 1, 1))


def test_withdrawn_batches_remain_excluded(warehouse, history, measured):
    _, ledger_df = history
    refresh_gold(warehouse, measured, "first", "second", "third")
    changes_df = withdraw_batches(warehouse, measured, of(ledger_df, "third"))
    assert collect_sorted(changes_df, "outcome", "flow") == [
        ("removed", None),
        ("removed", None),
        ("restored", 2),
    ]
    assert warehouse.facts.version().parts.keys() == {"2025-01-06", "2025-01-07"}
    assert "2025-01-07" not in warehouse.facts.changed_parts(1)

    versions = get_gold_versions(warehouse)
    assert withdraw_batches(warehouse, measured, of(ledger_df, "third")).isEmpty()
    assert get_gold_versions(warehouse) == versions

    withdraw_batches(warehouse, measured, of(ledger_df, "second"))
    assert_gold_matches_full_rebuild(warehouse, of(measured, "first"))
    refresh_facts(
        warehouse,
        from_raw(*history),
        silver.loaded_batches(ledger_df),
        full_refresh=True,
    )
    assert collect_sorted(warehouse.facts.read(), "batch_id") == [("first",)]
