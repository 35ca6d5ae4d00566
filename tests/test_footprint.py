"""Tests for write volume, shuffles and per-task data size, none of which are visible in job results."""

import math
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lanewise.analytics import calibration, congestion, sensors
from lanewise.jobs import discover_jobs
from lanewise.models import gold, silver
from lanewise.operators.joins import BROADCAST_SETTING
from lanewise.operators.ranking import latest
from lanewise.plans.incremental import (
    build_fact_versions,
    from_silver,
    merge_facts,
    refresh_facts,
    refresh_silver,
)
from lanewise.quality import screening
from lanewise.quality.checks import count_failures
from lanewise.quality.suite import SUITE
from lanewise.session import size_tasks
from lanewise.sources import schemas
from lanewise.sources.table import BUCKETS_SETTING
from tests import builders
from tests.builders import (
    HOUR,
    MONDAY,
    batch,
    make_df,
    make_reading,
    sources,
    collect_sorted,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def deliveries(spark):
    readings = [
        make_reading(MONDAY + day * 24 * HOUR, site_id=n, lane=None)
        for n in range(20)
        for day in range(2)
    ]
    corrections = [make_reading(site_id=7, lane=None, flow_raw=flow) for flow in (1, 2)]
    return sources(
        spark,
        (
            batch("all", "2024-12-01"),
            [
                *readings,
                make_reading(period_start=""),
                make_reading(flow_raw="unreadable"),
            ],
        ),
        (
            batch("fix", "2025-01-20"),
            [
                *corrections,
                make_reading(site_id="new"),
                make_reading(period_start="", flow_raw=3),
            ],
        ),
    )


@pytest.fixture(scope="module")
def measured(deliveries):
    return silver.measurements(*deliveries).localCheckpoint()


@pytest.fixture
def written(spark, monkeypatch):
    """Capture the query plan of every Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture
def large_tables(monkeypatch):
    """Set the small-table threshold to zero so no stored table qualifies for a full shuffle."""
    monkeypatch.setattr("lanewise.sources.table.SMALL_BYTES", 0)


@pytest.fixture(scope="module")
def data_dir(deliveries, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("deliveries")
    for df, table_name in zip(deliveries, ("raw_records", "ingestion_batches")):
        df.coalesce(1).write.parquet(f"{source_dir}/{table_name}.parquet")
    return str(source_dir)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(plans: list[str]) -> set[str]:
    assert plans
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(plans))
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))


def test_silver_quarantines_all_malformed_rows_without_checkpointing_records(
    warehouse, deliveries, measured, monkeypatch
):
    records_df, ledger_df = deliveries
    checkpointed_columns = []
    original_checkpoint = type(records_df).checkpoint
    monkeypatch.setattr(
        type(records_df),
        "checkpoint",
        lambda df: checkpointed_columns.extend(df.columns) or original_checkpoint(df),
    )
    null_row_number_df = records_df.selectExpr(
        "batch_id", "bigint(NULL)", "payload", "ingested_at"
    )
    refresh_silver(
        warehouse, records_df.union(records_df).union(null_row_number_df), ledger_df
    )
    assert "source_row_number" not in checkpointed_columns
    assert warehouse.measurements.read().count() == 3 * measured.count()
    assert collect_sorted(warehouse.quarantine.read(), "source_row_number") == [
        (None,),
        (43,),
        (43,),
    ]


def test_streaming_upsert_does_not_shuffle_stored_facts_or_hash_columns(
    spark, data_dir, measured, written, large_tables
):
    facts_df = discover_jobs()["stream_hourly_upsert"](spark, data_dir)
    assert get_shuffled_columns(written).isdisjoint({"natural_key", "record_id"})
    assert_same_rows(facts_df, gold.hourly_facts(measured).select(*facts_df.columns))


def test_merge_is_exact_with_saturated_bloom_filter_and_removes_temp_files(
    warehouse, measured, large_tables, monkeypatch, tmp_path
):
    monkeypatch.setattr("lanewise.operators.joins.SIEVE_WORDS", 1)
    monkeypatch.setattr("lanewise.session.shared_folder", lambda spark: str(tmp_path))
    for batch_id in ("fix", "all"):
        merge_facts(
            warehouse.facts,
            build_fact_versions(
                warehouse, measured.filter(measured.batch_id == batch_id), 1
            ),
        )
    assert_same_rows(
        warehouse.facts.read().drop("last_run"), gold.hourly_facts(measured)
    )
    assert list((tmp_path / "lanewise").iterdir()) == []


def test_merge_compacts_date_partition_with_many_small_files(
    warehouse, measured, large_tables, setting
):
    versions_df = build_fact_versions(
        warehouse, measured.filter("measure_date = '2025-01-06'"), 1
    )
    setting("spark.sql.files.maxRecordsPerFile", 1)
    merge_facts(warehouse.facts, versions_df)
    setting("spark.sql.files.maxRecordsPerFile", 0)
    merge_facts(warehouse.facts, versions_df.filter("batch_id = 'fix'"))
    assert len(warehouse.facts.read().inputFiles()) == 1


def test_size_tasks_tunes_only_large_inputs_and_preserves_user_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "7m")
    initial_conf = session.conf.getAll
    assert size_tasks(session, 2**20).conf.getAll == initial_conf
    size_tasks(session, 2**36)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "7m"
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "16384"
    )


def test_compaction_does_not_shuffle(warehouse, measured, written, setting):
    setting(BUCKETS_SETTING, 2)
    setting("spark.sql.files.maxRecordsPerFile", 2)
    table = warehouse.facts.replace(gold.hourly_facts(measured))
    setting("spark.sql.files.maxRecordsPerFile", 0)
    written.clear()
    table.compact()
    table.free_superseded()
    assert not get_shuffled_columns(written)
    assert len(table.read().inputFiles()) == len(table.version().parts) == 5
    assert_same_rows(table.read_all_files().drop("file"), gold.hourly_facts(measured))


def test_stream_broadcasts_relevant_subset_of_large_ledger(
    spark, deliveries, measured, written, setting, tmp_path
):
    records_df, ledger_df = deliveries
    _, empty_batches_df = sources(spark, *((batch(f"idle{n}"), []) for n in range(100)))
    records_df.write.parquet(f"{tmp_path}/raw_records.parquet")
    ledger_df.union(empty_batches_df).write.parquet(
        f"{tmp_path}/ingestion_batches.parquet"
    )
    setting(BROADCAST_SETTING, 2_000)
    daily_df = discover_jobs()["stream_daily_total"](spark, str(tmp_path))
    assert not any("_salt" in plan for plan in written)
    assert_same_rows(daily_df, gold.daily_total(gold.hourly_facts(measured)))


def test_incremental_runs_do_not_shuffle_stored_facts_or_hash_columns(
    spark, data_dir, measured, written, large_tables
):
    facts_df = discover_jobs()["hourly_incremental"](spark, data_dir)
    assert get_shuffled_columns(written).isdisjoint({"natural_key", "record_id"})
    assert_same_rows(facts_df, gold.hourly_facts(measured))


def test_merge_preserves_last_run_of_unaffected_facts(
    spark, data_dir, measured, written, large_tables
):
    daily_df = discover_jobs()["daily_incremental"](spark, data_dir)
    assert get_shuffled_columns(written).isdisjoint({"natural_key", "record_id"})
    assert collect_sorted(daily_df.filter("last_run <> 1"), "site_id", "last_run") == [
        ("7", 2),
        ("A", 2),
        ("new", 2),
    ]
    assert_same_rows(
        daily_df.drop("last_run"), gold.daily_total(gold.hourly_facts(measured))
    )


def test_batch_retraction_does_not_shuffle_unaffected_facts(
    spark, data_dir, written, large_tables
):
    changes_df = discover_jobs()["batch_retraction"](spark, data_dir)
    assert get_shuffled_columns(written).isdisjoint({"natural_key", "record_id"})
    assert collect_sorted(changes_df, "site_id", "outcome", "flow") == [
        ("7", "restored", 100),
        ("A", "restored", 100),
        ("new", "removed", None),
    ]


def test_refresh_from_silver_writes_facts_once_without_shuffling_hash_columns(
    warehouse, deliveries, measured, written
):
    refresh_facts(warehouse, from_silver(measured), deliveries[1])
    assert sum("period_start" in plan for plan in written) == 1
    assert get_shuffled_columns(written).isdisjoint({"natural_key", "record_id"})
    assert_same_rows(
        warehouse.facts.read().drop("last_run"), gold.hourly_facts(measured)
    )


def test_rebuild_deduplicates_map_side_without_shuffling_hash_columns(
    spark, data_dir, measured, written
):
    facts_df = discover_jobs()["hourly_facts"](spark, data_dir)
    assert re.search(r"row_number\(\), 1, Partial", written[-1])
    assert get_shuffled_columns(written).isdisjoint({"natural_key", "record_id"})
    assert_same_rows(facts_df, gold.hourly_facts(measured))


@pytest.mark.parametrize(
    "name", ["sensor_fault_runs", "flow_forecast", "check_suite", "hourly_facts_utc"]
)
def test_job_bounds_partition_size_for_large_inputs(spark, data_dir, monkeypatch, name):
    session = spark.newSession()
    n_splits = 2 * spark.sparkContext.defaultParallelism
    (parquet_file,) = Path(data_dir, "raw_records.parquet").glob("*.parquet")
    monkeypatch.setattr(
        "lanewise.session.SPLIT_BYTES", parquet_file.stat().st_size // n_splits
    )
    discover_jobs()[name](session, data_dir).collect()
    assert session.read.parquet(str(parquet_file)).rdd.getNumPartitions() >= n_splits
    assert (
        int(
            session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
        )
        >= 4 * n_splits
    )


def test_merge_ranks_new_keys_only_once(spark, warehouse, monkeypatch):
    versions_df = silver.measurements(
        *sources(
            spark,
            (batch("first", "2025-01-10"), [make_reading()]),
            (
                batch("second"),
                [
                    make_reading(site_id=site_id, flow_raw=flow)
                    for site_id in "AB"
                    for flow in (1, 2)
                ],
            ),
        )
    )
    reranked_rows = []

    def spy_latest(df, key, version, highest=()):
        reranked_rows.extend(collect_sorted(df, "site_id") if highest else [])
        return latest(df, key, version, highest)

    monkeypatch.setattr("lanewise.plans.incremental.latest", spy_latest)
    for run_number, batch_id in enumerate(["first", "second"], 1):
        merge_facts(
            warehouse.facts,
            build_fact_versions(
                warehouse,
                versions_df.filter(versions_df.batch_id == batch_id),
                run_number,
            ),
        )
    assert reranked_rows == [("A",), ("A",)]
    assert collect_sorted(warehouse.facts.read(), "site_id", "flow", "last_run") == [
        ("A", 2, 2),
        ("B", 2, 2),
    ]


def test_ranked_facts_are_sorted_by_batch_before_rebalancing_by_date(
    warehouse, measured, written
):
    merge_facts(
        warehouse.facts, build_fact_versions(warehouse, measured, 1), is_stored=True
    )
    assert re.search(
        r"Arguments: \[batch_time#\d+ ASC.*REBALANCE", written[-1], re.DOTALL
    )
    assert_same_rows(
        warehouse.facts.read().drop("last_run"), gold.hourly_facts(measured)
    )


def test_screening_skips_parsing_when_silver_is_materialized(
    spark, warehouse, monkeypatch
):
    source_dfs = sources(
        spark,
        (batch("good"), [make_reading()]),
        (batch("bad"), [make_reading(), make_reading(site_id=None)]),
    )
    refresh_silver(warehouse, *source_dfs)
    monkeypatch.delattr(silver, "field_texts")
    for df in screening.filter_valid_key_batches(
        *source_dfs, warehouse.measurements.read()
    ):
        assert collect_sorted(df, "batch_id") == [("good",)]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_unique_check_compares_full_keys_only_for_duplicate_hashes(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            "lanewise.quality.checks.key_hash", lambda key: "length(record_id)"
        )
    df = make_df(
        spark, [(value,) for value in [*"aaabcdd", None, None]], "record_id string"
    )
    failures_df = count_failures(
        df, [check for check in SUITE["silver_measurements"] if check.name == "unique"]
    )
    assert re.search(
        r"hashpartitioning\(record_id.*LeftSemi",
        get_executed_plan(failures_df),
        re.DOTALL,
    )
    assert collect_sorted(failures_df, "n_failures") == [(2,)]


def test_free_flow_speed_join_avoids_sort_when_broadcast_is_disabled(measured, setting):
    setting(BROADCAST_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    speeds_df = congestion.with_free_flow_speed(
        gold.total_hours(gold.hourly_facts(measured))
    )
    assert "Sort" not in get_executed_plan(speeds_df)
    assert collect_sorted(speeds_df, "free_speed") == [(80,)] * 41


def test_only_corridor_hours_with_duplicate_keys_are_ranked(spark, measured):
    lane_fields = {"site_index": "1", "lane": "lane1", "period_start": MONDAY}
    corridors_df = make_df(
        spark,
        [{"site_id": site_id, **lane_fields} for site_id in ("new", "x", "y", "y")],
        schemas.CORRIDOR_HOURS,
    )
    hourly_df = gold.traffic_hours(gold.hourly_facts(measured), corridors_df)
    assert re.search(
        "Window.*LeftSemi.*LeftAnti", get_executed_plan(hourly_df), re.DOTALL
    )
    assert collect_sorted(hourly_df.filter("lane IS NOT NULL"), "site_id", "flow") == [
        ("new", 100),
        ("x", None),
        ("y", None),
    ]


def test_daily_levels_compute_exact_medians_with_one_shuffle(spark):
    flows = {0: 100, 1: 100, 2: 100, 24: 400, 25: 1600}
    hourly_df = builders.make_total_hours(
        spark,
        [make_reading(MONDAY + n * HOUR, flow_raw=flow) for n, flow in flows.items()],
    )
    daily_df = calibration._compute_daily_levels(
        hourly_df.localCheckpoint(), min_hours=2
    )
    assert get_executed_plan(daily_df).count("Exchange") == 1
    assert [
        level for _, level in collect_sorted(daily_df, "measure_date", "own")
    ] == pytest.approx([-math.log(2), math.log(8) / 2])


def test_hours_outside_fault_runs_are_filtered_before_aggregation(spark, monkeypatch):
    flows = [1, 2, 3, 7, 7, 7, 4, 5, 6]
    hourly_df = builders.make_total_hours(
        spark,
        [
            make_reading(MONDAY + n * HOUR, flow_raw=flow)
            for n, flow in enumerate(flows)
        ],
    )
    group_by_inputs = []
    original_group_by = type(hourly_df).groupBy
    monkeypatch.setattr(
        type(hourly_df),
        "groupBy",
        lambda df, *cols: group_by_inputs.append(df) or original_group_by(df, *cols),
    )
    assert collect_sorted(
        sensors.sensor_fault_runs(hourly_df), "stuck_flow", "n_hours"
    ) == [(7, 3)]
    assert collect_sorted(group_by_inputs[0], "stuck_flow") == [
        (1,),
        (6,),
        (7,),
        (7,),
        (7,),
    ]


def test_flow_forecast_avoids_sort_merge_join(spark, data_dir, setting):
    setting(BROADCAST_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "SortMergeJoin" not in get_executed_plan(
        discover_jobs()["flow_forecast"](spark, data_dir)
    )


def test_redelivery_detection_avoids_sort_aggregate(spark, tmp_path, monkeypatch):
    records_with_duplicates = builders.records(
        "a", [make_reading(), make_reading(site_id="B"), make_reading(site_id="B")]
    )
    ledger_rows = [batch("a"), batch("a"), batch("b")]
    source_dir = builders.write_tables(
        tmp_path,
        ingestion_batches=ledger_rows,
        raw_records=[
            *records_with_duplicates,
            *builders.records("b", [make_reading()]),
        ],
    )
    df_class = type(spark.range(0))
    plans = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    assert collect_sorted(
        discover_jobs()["delivery_latency"](spark, source_dir),
        "n_keys",
        "n_redelivered",
    ) == [(2, 1)]
    assert plans and not any("SortAggregate" in plan for plan in plans)


def test_check_suite_sorts_only_measurements_with_duplicate_keys(
    spark, data_dir, written
):
    discover_jobs()["check_suite"](spark, data_dir)
    (ranking_plan,) = (plan for plan in written if "Window" in plan)
    assert re.search("Window.*LeftSemi.*LeftAnti", ranking_plan, re.DOTALL)


def test_utc_facts_are_ranked_without_shuffling_record_id(
    spark, data_dir, written, tmp_path
):
    discover_jobs()["hourly_facts_utc"](spark, data_dir).write.parquet(
        f"{tmp_path}/facts"
    )
    assert "record_id" not in get_shuffled_columns(written)
