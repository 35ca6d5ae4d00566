"""Tests for facts, daily aggregates and metrics against manually calculated values."""

from datetime import datetime
from decimal import Decimal

import pytest

from lanewise.metrics.catalog import METRIC_SETS, InvalidRequest
from lanewise.metrics.explore import explore, roll_up, subtotals
from lanewise.models import gold, silver, variants
from tests.builders import (
    HOUR,
    MONDAY,
    batch,
    facts,
    measurements,
    make_reading,
    sources,
    collect_sorted,
)


@pytest.fixture
def one_day(spark):
    return facts(
        spark,
        [
            make_reading(
                MONDAY, flow_raw=100, speed_raw=80, weighted_speed_raw=90, speed_obs=10
            ),
            make_reading(
                MONDAY + HOUR,
                flow_raw=300,
                speed_raw=60,
                weighted_speed_raw=-1,
                speed_obs=30,
            ),
            make_reading(MONDAY + 2 * HOUR, flow_raw=-1, speed_raw=100, speed_obs=0),
            make_reading(MONDAY + 3 * HOUR, 30, flow_raw=50, speed_raw=50, speed_obs=5),
            make_reading(MONDAY, vehicle_category="long", flow_raw=7),
            make_reading(MONDAY, vehicle_category="", flow_raw=9),
        ],
    )


def test_daily_aggregates_use_full_hours_only(one_day):
    expected = {
        "n_delivered": 4,
        "n_full_hours": 3,
        "flow_sum": 400,
        "flow_mean": 200,
        "speed_mean": 80,
        "speed_numerator": 2700,
        "speed_weight": 40,
        "speed_weighted_mean": 67.5,
        "flow_coverage_pct": Decimal("66.67"),
        "speed_coverage_pct": 100,
    }
    assert collect_sorted(gold.daily_total(one_day), *expected) == [
        tuple(expected.values())
    ]
    assert collect_sorted(
        gold.daily_category(one_day), "vehicle_category", "flow_sum"
    ) == [("long", 7)]
    assert collect_sorted(
        gold.daily_quality(one_day), "n_delivered", "flow_coverage_pct"
    ) == [(4, 75)]


def test_hourly_facts_keep_latest_version_regardless_of_quality(spark):
    versions_df = silver.measurements(
        *sources(
            spark,
            (batch("z", "2025-02-01"), [make_reading()] * 5),
            (batch("a", "2025-02-02"), [make_reading()] * 2),
            (batch("b", "2025-02-02"), [make_reading(), make_reading(flow_error=1)]),
            (batch("c", "2025-02-02"), [make_reading()]),
            (
                batch("t", "2025-02-03", file_name="intensiteit_snelheid_test.csv"),
                [make_reading()],
            ),
        )
    )
    assert collect_sorted(
        gold.hourly_facts(versions_df), "batch_id", "quality_status"
    ) == [("b", "data_error")]
    assert collect_sorted(
        gold.hourly_facts(versions_df, excluded_files=[]), "batch_id"
    ) == [("t",)]


def test_natural_key_preserves_null_positions(spark):
    pairs = [("x", ""), ("", "x"), ("null", "x"), ('x","x', ""), ("x", "x")]
    facts_df = facts(
        spark,
        [
            make_reading(lane=lane, vehicle_category=category)
            for lane, category in pairs
        ],
    )
    assert len(set(collect_sorted(facts_df, "natural_key"))) == len(pairs)


def test_daily_total_uses_calendar_year_and_iso_week(spark):
    daily_df = gold.daily_total(
        facts(
            spark,
            [make_reading(datetime(2024, 12, 30)), make_reading(datetime(2025, 1, 5))],
        )
    )
    assert collect_sorted(daily_df, "year", "iso_week", "iso_weekday") == [
        (2024, 1, 1),
        (2025, 1, 7),
    ]


def test_utc_facts_preserve_duration_across_dst_transitions(spark):
    periods = [
        ("2024-10-27 01:00", "2024-10-27 02:00"),
        ("2024-10-27 02:00", "2024-10-27 02:00"),
        ("2024-10-27 02:00", "2024-10-27 03:00"),
        ("2025-03-30 01:00", "2025-03-30 03:00"),
    ]
    payloads = [
        make_reading(period_start=start, period_end=end) for start, end in periods
    ]
    facts_df = variants.hourly_facts_utc(
        measurements(spark, payloads, variants.PERIOD_TEXT_FIELDS)
    )
    rows = collect_sorted(
        facts_df, "start_utc", "unix_seconds(start_utc) DIV 3600 % 24", "is_full_hour"
    )
    assert [row[1:] for row in rows] == [(23, True), (0, True), (1, True), (0, True)]


def test_explore_computes_all_catalog_metrics(one_day):
    cases = {
        "hourly_facts": (one_day, (6,)),
        "daily_total": (
            gold.daily_total(one_day),
            (400, 2700, 40, 67.5, 2, 3, 3, 200 / 3, 100),
        ),
        "daily_category": (gold.daily_category(one_day), (7, 800, 10, 80)),
        "daily_quality": (gold.daily_quality(one_day), (4, 0, 0)),
    }
    assert sum(len(metric_set.metrics) for metric_set in METRIC_SETS.values()) == 17
    for table_name, (df, expected) in cases.items():
        metrics = list(METRIC_SETS[table_name].metrics)
        assert collect_sorted(
            explore(df, table_name, metrics, METRIC_SETS[table_name].required), *metrics
        ) == [expected]


def test_explore_applies_filter_sort_and_limit(spark):
    flows = {"A": 5, "B": -1, "C": 9, "D": 5, "E": 99}
    daily_df = gold.daily_total(
        facts(
            spark,
            [
                make_reading(site_id=site_id, flow_raw=flow)
                for site_id, flow in flows.items()
            ],
        )
    )
    result_df = explore(
        daily_df,
        "daily_total",
        ["total_flow"],
        ["site_id"],
        ["site_id < 'E'"],
        ["-total_flow"],
        3,
    )
    assert collect_sorted(result_df) == [(1, "C", 9), (2, "A", 5), (3, "D", 5)]


@pytest.mark.parametrize(
    "request_",
    [
        {"table": "silver", "metrics": ["total_flow"]},
        {"table": "daily_total", "metrics": ["profit"]},
        {"table": "daily_total", "metrics": ["total_flow"], "dimensions": ["flow_sum"]},
        {"table": "daily_total", "metrics": ["total_flow"], "sort": ["-lane"]},
        {"table": "daily_total", "metrics": ["total_flow"], "limit": 0},
    ],
)
def test_invalid_requests_are_rejected(one_day, request_):
    with pytest.raises(InvalidRequest):
        explore(gold.daily_total(one_day), **request_)


def test_roll_up_rejects_aggregation_across_overlapping_categories(one_day):
    with pytest.raises(InvalidRequest, match="vehicle_category"):
        roll_up(gold.daily_category(one_day), "daily_category", ["year"])


def test_subtotals_return_no_rows_for_empty_input(one_day):
    empty_df = gold.daily_total(one_day).filter("site_id = 'nowhere'")
    assert not collect_sorted(
        subtotals(
            empty_df, "daily_total", {"lane": ["lane"], "all": []}, ["total_flow"]
        )
    )
