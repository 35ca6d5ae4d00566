"""Physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from lanewise.jobs import discover_jobs
from lanewise.models import silver
from lanewise.operators.joins import BROADCAST_SETTING, BatchSet
from lanewise.plans.incremental import from_raw, merge_facts
from lanewise.sources import schemas
from lanewise.streaming.increments import file_stream

# The JVM interprets methods above this size instead of JIT-compiling them.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "busiest_sites",
        "category_shares",
        "check_plausibility",
        "hourly_facts_utc",
        "kpi_restatement",
        "layer_reconciliation",
        "metrics_rollup",
        "missing_hour_gaps",
        "road_direction_daily",
        "sensor_fault_runs",
    ],
)
def test_payloads_are_parsed_once_in_the_jvm(spark, awkward_dir, plan_of, name):
    plan = plan_of(discover_jobs()[name](spark, awkward_dir))
    assert plan.count("from_json(") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_daily_total_shuffles_twice_after_window_group_limit(awkward_data, plan_of):
    nodes = operators(plan_of(awkward_data.daily_total()))
    assert nodes.count("Exchange") == 2
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_large_ledger_join_is_salted_and_does_not_shuffle_payloads(
    awkward_data, plan_of, setting
):
    setting(BROADCAST_SETTING, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(awkward_data.measurements())
    shuffles = re.findall(r"\) Exchange\n(.*\n.*)", plan)
    assert "Broadcast" not in plan
    assert (
        sum(
            bool(re.search(r"hashpartitioning\(batch_id#\d+, _salt", shuffle))
            for shuffle in shuffles
        )
        >= 2
    )
    assert not any("payload" in shuffle for shuffle in shuffles)


def test_record_shuffles_use_salted_keys(
    spark, awkward_dir, awkward_data, plan_of, setting, monkeypatch, tmp_path
):
    setting(BROADCAST_SETTING, -1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("lanewise.operators.joins.MAX_LISTED_KEYS", 0)
    large_batch_set = BatchSet(awkward_data.ledger)
    for df in (
        large_batch_set.only(awkward_data.records),
        large_batch_set.others(awkward_data.records),
        silver.measurements(
            file_stream(spark, tmp_path, schemas.RECORDS), awkward_data.ledger
        ),
        *(
            discover_jobs()[name](spark, awkward_dir)
            for name in ("check_source_integrity", "ingest_restart")
        ),
    ):
        shuffles = re.findall(r"\) Exchange\n.*source_row_number.*\n(.*)", plan_of(df))
        assert shuffles and all("_salt" in keys for keys in shuffles)


def test_merge_ranks_only_existing_rows_with_a_new_version(
    awkward_data, warehouse, plan_of, monkeypatch
):
    facts_table = warehouse.facts.replace(
        awkward_data.facts().selectExpr("*", "1 AS last_run")
    )
    written_dfs = []
    monkeypatch.setattr(
        facts_table, "replace_parts", lambda partitions, df: written_dfs.append(df)
    )
    merge_facts(facts_table, facts_table.read().limit(1))
    ranking_plan, _, passthrough_plan = plan_of(written_dfs[0], "simple").partition(
        "LeftAnti"
    )
    assert ranking_plan.index("Window") < ranking_plan.index("LeftSemi")
    assert not re.search("Window|Exchange hash", passthrough_plan)


def test_check_suite_prunes_parquet_columns(spark, awkward_dir, plan_of):
    plan = plan_of(discover_jobs()["check_suite"](spark, awkward_dir))
    assert "ExistingRDD" not in plan
    assert (
        max(
            schema.count(":")
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        )
        <= 9
    )


def test_neighbour_distances_are_computed_before_joining_flows(
    spark, awkward_dir, plan_of
):
    plan = plan_of(discover_jobs()["neighbour_flow_agreement"](spark, awkward_dir))
    distance_nodes = [node for node in plan.split("\n\n") if "ASIN" in node]
    assert distance_nodes and not any("flows" in node for node in distance_nodes)


def test_small_batch_set_filter_is_pushed_down_to_raw_scan(awkward_data, plan_of):
    small_batch_set = BatchSet(awkward_data.ledger.filter("request_id = 'r1'"))
    plan = plan_of(from_raw(awkward_data.records, awkward_data.ledger)(small_batch_set))
    assert re.search(
        r"raw_records.parquet\]\nPushedFilters: .*In\(batch_id, \[b1,b2\]\)", plan
    )


def test_large_batch_set_filter_is_applied_before_parsing(
    awkward_data, plan_of, monkeypatch
):
    monkeypatch.setattr("lanewise.operators.joins.MAX_LISTED_KEYS", 1)
    large_batch_set = BatchSet(awkward_data.ledger.filter("request_id = 'r1'"))
    nodes = operators(
        plan_of(from_raw(awkward_data.records, awkward_data.ledger)(large_batch_set))
    )
    assert not any(node.endswith("Join") for node in nodes[nodes.index("Generate") :])


def test_generated_methods_stay_below_jit_limit(awkward_data, plan_of, setting):
    setting("spark.sql.adaptive.enabled", False)
    for df in (
        awkward_data.measurements(),
        awkward_data.facts(),
        awkward_data.daily_total(),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
