"""Test jobs on small synthetic datasets against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime
from hashlib import md5
from math import inf, nan

import pytest
from pytest import approx

from lanewise.functions.geo import METRES_PER_DEGREE
from lanewise.jobs import discover_jobs
from lanewise.models.fields import TEST_FILES
from tests.builders import (
    HOUR,
    MONDAY,
    batch,
    make_reading,
    records,
    site,
    collect_sorted,
    utc,
    write_tables,
)

DAY = 24 * HOUR
at = datetime.fromisoformat


@dataclass
class Example:
    """A job test case. ``shown`` holds semicolon-separated expressions to select from the job's output."""

    shown: str
    expected: list[tuple]
    payloads: list = field(default_factory=list)
    deliveries: list[tuple[dict, list]] = field(default_factory=list)
    tables: dict = field(default_factory=dict)


def make_reading_series(
    first: datetime, name: str, values: list, step=HOUR, **changes
) -> list[dict]:
    """Build one reading per value at ``step`` intervals; a None value leaves a gap in the series."""
    return [
        make_reading(first + i * step, **{name: v}, **changes)
        for i, v in enumerate(values)
        if v is not None
    ]


def flows(first: datetime, values: list, step=HOUR, **changes) -> list[dict]:
    return make_reading_series(first, "flow_raw", values, step, **changes)


def speeds(first: datetime, values: list, **changes) -> list[dict]:
    return make_reading_series(first, "speed_raw", values, **changes)


def north_of(name: str, metres: float, **changes) -> dict:
    return site(name, latitude=52 + metres / METRES_PER_DEGREE, **changes)


ANALYSIS_EXAMPLES = {
    "missing_hour_gaps": Example(
        "lane; gap_start; missing_hours",
        [(None, at("2025-01-31 23:00"), 2.5), ("lane1", at("2025-03-30 02:00"), 1)],
        [
            make_reading(at("2025-01-31 22:00"), lane=None),
            make_reading(at("2025-02-01 01:30"), lane=None),
        ]
        + flows(at("2025-03-30 00:00"), [1, -1, None, 1]),
    ),
    "calendar_coverage": Example(
        "day(measure_date); hours_delivered; flow_hours; string(flow_coverage_pct)",
        [(1, 0, 0, "0.00"), (2, 1, 1, "4.17"), (31, 2, 1, "4.17")],
        flows(at("2024-12-31 05:00"), [1, 1, -1], HOUR / 2)
        + [make_reading(at("2025-01-02 00:00"))],
    ),
    "gap_interpolation": Example(
        "hour(period_start); round(flow_estimate, 9); gap_hours",
        [(0, 20, 2), (1, 30, 2), *((hour, 40, 6) for hour in range(3, 9))],
        flows(
            at("2025-01-31 23:00"), [10, -1, None, 40, *[None] * 6, 40, *[None] * 7, 40]
        ),
    ),
    "weekly_profile": Example(
        "iso_weekday; n_flow_hours; flow_mean; flow_median; weighted_speed",
        [(1, 4, 40, 25, 80), (7, 0, None, None, 80)],
        flows(MONDAY, [10, 10, 40, 100], 7 * DAY) + flows(MONDAY - DAY, [-1]),
    ),
    "peak_hours": Example(
        "half; hour(peak_start); peak_flow; n_series; day_share",
        [("am", 10, 30, 2, 0.3), ("pm", 12, 40, 1, 0.4)],
        flows(MONDAY + 10 * HOUR, [10, 30, 40])
        + flows(MONDAY + 10 * HOUR, [20, -1], lane=None),
    ),
    "rolling_trend": Example(
        "day(measure_date); days_7d; flow_mean_7d; flow_mean_28d; week_ratio",
        [
            (3, 1, 40, 30, None),
            (6, 1, 10, 10, None),
            (12, 2, 15, 15, None),
            (13, 2, 25, 20, 3),
        ],
        [
            make_reading(MONDAY + days * DAY, flow_raw=flow)
            for days, flow in ((0, 10), (6, 20), (7, 30), (28, 40))
        ],
    ),
    "average_daily_traffic": Example(
        "month(month_start); n_days; n_complete_days; workday_traffic; weekend_traffic; daily_traffic",
        [(1, 1, 1, 24, None, None), (2, 3, 2, 240, 72, 192)],
        flows(at("2025-01-31"), [1] * 24 + [3] * 24 + [9] * 23 + [-1] + [10] * 24),
    ),
    "category_shares": Example(
        "lane; vehicle_category; n_hours; category_flow; total_flow; share",
        [(None, "long", 1, 25, 100, 0.25)],
        flows(MONDAY, [100, -1, 100], lane=None)
        + flows(MONDAY, [10, 10], lane=None, vehicle_category="long", site_index=2)
        + flows(MONDAY, [15], lane=None, vehicle_category="long", site_index=3),
    ),
    "speed_percentiles": Example(
        "n_hours; total_weight; v15; v50; v85",
        [(4, 100, 50, 70, 70)],
        [
            make_reading(MONDAY + i * HOUR, weighted_speed_raw=speed, speed_obs=weight)
            for i, (speed, weight) in enumerate(
                [(10, 0), (50, 15), (60, 34), (70, 36), (None, 15)]
            )
        ],
    ),
    "design_hour_volume": Example(
        "site_id; n_hours; lane_coverage; design_flow; k_factor; reliable",
        [
            ("A", 672, approx(672 / 673), 200, approx(1 / 13), True),
            ("B", 1, 1, None, None, False),
        ],
        flows(MONDAY, ([50] * 22 + [150] * 2) * 28 + [900])
        + flows(MONDAY, [50] * 672 + [-1], lane="lane2")
        + [make_reading(site_id="B")],
    ),
    "peak_hour_factor": Example(
        "hour(hour_start); hour_flow; quarter_flow; peak_hour_factor",
        [(0, 100, 160, 0.625)],
        flows(
            MONDAY,
            [80, 80, 80, 160, *[100] * 4, 900, 900, 900, -1],
            HOUR / 4,
            minutes=15,
        ),
    ),
    "road_direction_daily": Example(
        "day(measure_date); road_number; n_sites; n_hours; flow_mean",
        [(6, None, 1, 1, None), (6, "W1", 1, 1, 10), (7, "W2", 1, 1, 20)],
        flows(MONDAY + 23 * HOUR, [10, 20]) + flows(MONDAY, [-1], site_id="a"),
        tables={
            "site_versions": [
                site("A"),
                site("A", 2, road_number="W2", valid_from=date(2025, 1, 7)),
            ]
            * 2
        },
    ),
    "stitched_site_history": Example(
        "location_id; n_sites; flow_sum",
        [("C", 2, 200), ("loop", 1, 100), ("new", 1, 100)],
        [make_reading(site_id=site_id) for site_id in ("A", "C", "loop", "new")],
        tables={
            "site_versions": [
                site(old, successor_id=new)
                for old, new in ("AB", "BC", "CD", ["loop"] * 2)
            ]
        },
    ),
    "busiest_sites": Example(
        "month(month_start); position; site_id; site_name; total_flow",
        [
            (1, 1, "K", "new", 7),
            *((2, i + 1, site_id, None, 100) for i, site_id in enumerate("ABCDEFGHIJ")),
        ],
        [make_reading(at("2025-02-01"), site_id=site_id) for site_id in "aABCDEFGHIJ"]
        + flows(at("2025-01-31 23:00"), [7, 99], site_id="K"),
        tables={
            "site_versions": [site("K", site_name="old"), site("K", 2, site_name="new")]
        },
    ),
    "congestion_episodes": Example(
        "episode_start; n_hours; free_speed; min_speed; vehicles",
        [
            (at("2025-01-31 23:00"), 2, 100, 10, 200),
            (at("2025-02-01 02:00"), 1, 100, 0, 100),
        ],
        speeds(
            at("2025-01-31 22:00"), [60, 59.9, 10, None, 0, *[100] * 13, 101, 101, 101]
        ),
    ),
    "travel_time_reliability": Example(
        "site_id; n_standstill_hours; travel_time_index; planning_time_index; lost_hours_per_km",
        [("A", 1, approx(20 / 19), 2, 1), ("B", 2, 1, inf, 0)],
        speeds(MONDAY, [0, 50, *[100] * 18])
        + speeds(MONDAY, [0, 0, *[100] * 18], site_id="B"),
    ),
    "carriageway_travel_time": Example(
        "hour(period_start); n_stretches; length_m; travel_minutes; standstill_m; flow_length_m; vehicle_km",
        [
            (0, 1, 3_000, approx(1.125 + 3), 0, 3_000, 195),
            (1, 1, 1_000, None, 500, 500, 4),
        ],
        [make_reading()],
        tables={
            "site_positions": [
                (name, 1, None, 7, metres)
                for name, metres in zip("ABCD", (0, 1_000, 3_000, 6_001))
            ],
            "corridor_hours": [
                ("A", "1", MONDAY, "lane1", 1, 1),
                ("B", "1", MONDAY, None, 5, -1),
                *[("C", "1", MONDAY, None, 10, 20), ("C", "2", MONDAY, None, 20, 40)]
                * 2,
                ("D", "1", MONDAY, None, 5, 50),
                ("A", "1", MONDAY + HOUR, None, 8, 0),
                ("B", "1", MONDAY + HOUR, None, None, 50),
            ],
        },
    ),
    "sensor_fault_runs": Example(
        "run_start; kind; n_hours; stuck_flow",
        [
            (at("2024-12-31 22:00"), "stuck", 3, 5),
            (at("2025-01-01 04:00"), "outage", 3, None),
        ],
        flows(at("2024-12-31 22:00"), [5, 5, 5, 0, 0, 0, -1, -1, -1, 7, 7, None, 7]),
    ),
    "flow_anomalies": Example(
        "flow; typical_flow; mad; score",
        [(107, 100, 1, 7)],
        flows(MONDAY, [99, 99, 100, 100, 101, 101, 106, 107], 7 * DAY)
        + flows(MONDAY - DAY, [99, 99, 100, 100, 101, 101, 900], 7 * DAY),
    ),
    "neighbour_flow_agreement": Example(
        "site_a; site_b; round(distance_m); n_hours; correlation; flow_ratio",
        [("A", "B", 1_999, 24, approx(-1), 0.5), ("B", "C", 2, 24, None, 3)],
        [
            payload
            for site_id, values in zip(
                "ABCDE", ([1, 2] * 12, [4, 2] * 12, [1] * 24, [1] * 23, [1] * 24)
            )
            for payload in flows(at("2025-01-31 12:00"), values, site_id=site_id)
        ],
        tables={
            "site_versions": [
                *map(north_of, "ABCD", (0, 1_999, 2_001, 5)),
                site("E", road_number="W2"),
            ]
        },
    ),
}

MODEL_EXAMPLES = {
    "status_daily": Example(
        "day(measure_date); quality_status; n_records; n_flow_usable; n_no_category; n_deviation",
        [(None, "usable", 1, 1, 0, 0), (6, "excluded", 2, 1, 1, 1)],
        [
            make_reading(period_start=""),
            make_reading(exclusion="i", deviation=0),
            make_reading(exclusion="v", vehicle_category=""),
        ],
    ),
    "reference_values": Example(
        "hour(period_start); reference_flow; flow_ratio; speed_ratio",
        [(1, 50, 2, 0.5), (2, 0, None, 0.5), (3, None, None, 0.5)],
        make_reading_series(
            MONDAY,
            "reference_flow",
            [10, 50, 0, -1],
            reference_type="day",
            reference_speed=160,
        )
        + [make_reading()],
    ),
    "daily_spread": Example(
        "flow_min; flow_max; flow_stddev; n_spread_hours; speed_pooled_stddev",
        [(10, 30, 10, 2, approx(5))],
        [
            make_reading(
                MONDAY + n * HOUR, flow_raw=10 * n, speed_raw=speed, speed_spread=spread
            )
            for n, speed, spread in ((1, 76, 3), (2, 84, 3), (3, 10, -1))
        ],
    ),
    "quarter_hours_to_hourly": Example(
        "hour(hour_start); n_quarters; n_flow_quarters; flow; speed",
        [(0, 4, 4, 25, 80), (1, 4, 3, None, 80)],
        flows(MONDAY, [10, 20, 30, 40, 1, 1, 1, -1], HOUR / 4, minutes=15)
        + [make_reading(), make_reading(MONDAY + HOUR / 6, 15)],
    ),
    "correction_history": Example(
        "version; flow; change; flow_change; is_current; valid_to = valid_from",
        [
            (1, 5, "first", None, False, False),
            (2, 5, "repeat", 0, False, True),
            (3, 8, "correction", 3, False, True),
            (4, None, "correction", None, True, None),
        ],
        deliveries=[
            (batch("z", "2025-01-01"), flows(MONDAY, [5])),
            (batch("x"), flows(MONDAY, [5, -1], 0 * HOUR)),
            (batch("y"), flows(MONDAY, [8])),
        ],
    ),
    "kpi_restatement": Example(
        "day(measure_date); old_n_delivered; new_n_delivered; flow_change",
        [(6, 1, 2, 5), (7, 1, 1, None)],
        deliveries=[
            (batch("old", "2024-12-31 23:59"), flows(MONDAY, [1, 1, 1], DAY)),
            (
                batch("new", "2025-01-01"),
                flows(MONDAY + HOUR, [5]) + flows(MONDAY, [None, -1, 1, 9], DAY),
            ),
        ],
    ),
    "delivery_latency": Example(
        "n_keys; n_late; n_redelivered; median_hours; p95_hours; max_hours",
        [(4, 1, 1, 167, 169, 169)],
        deliveries=[
            (
                batch("summer", "2025-04-05 00:00"),
                flows(at("2025-03-29"), [1, 1, 1, 1]) * 2,
            ),
            (batch("again", "2025-06-01"), flows(at("2025-03-29"), [1])),
        ],
    ),
    "site_dimension": Example(
        "site_version; year(valid_from); year(valid_to); is_current; ever_valid",
        [
            (1, 1970, 2020, False, True),
            (2, 2020, 2020, False, False),
            (5, 2020, None, True, True),
        ],
        tables={
            "site_versions": [
                site("A"),
                *(site("A", n, valid_from=date(2020, 1, 1)) for n in (2, 5, 5)),
            ]
        },
    ),
}

AUDIT_EXAMPLES = {
    "export_contract_check": Example(
        "has_bom; missing_required; size(missing_optional); extra; repeated; likely_delimiter; conforms",
        [
            (
                True,
                ["eind_meetperiode", "id_meetlocatie", "start_meetperiode"],
                12,
                [" x", ";;;;;"],
                [" x"],
                ";",
                False,
            )
        ],
        tables={
            "export_files": [
                {
                    "object_key": key,
                    "uploaded_at": utc("2025-01-01"),
                    "content": content.encode(),
                }
                for key, content in (
                    ("a", '\N{BOM}meet_index, x, x,gem_snelheid,";;;;;"\n'),
                    ("empty", ""),
                )
            ]
        },
    ),
    "batch_audit": Example(
        "position; batch_id; n_stored; counts_agree",
        [(1, "z", 0, False), (2, "x", 1, True), (3, "y", 0, False)],
        deliveries=[
            (batch("y", rows_read=1, rows_loaded=0), []),
            (batch("x", rows_read=1, rows_loaded=1), ["{}"]),
            (batch("z", "2025-03-01", rows_loaded=0), []),
        ],
    ),
    "export_freshness": Example(
        "export_name; n_loaded; n_unfinished; silent_hours; median_pause_hours; p95_pause_hours; overdue",
        [
            ("a", 3, 0, 48, 24, 48, False),
            ("b", 2, 0, 96, 24, 24, True),
            ("c", 0, 1, None, None, None, False),
        ],
        deliveries=[
            (
                batch(
                    key,
                    f"2025-01-0{key[1]}",
                    export_name=key[0],
                    status="failed" if "c" in key else "loaded",
                ),
                [],
            )
            for key in ("a1", "a2", "a4", "b1", "b2", "c6")
        ],
    ),
    "check_plausibility": Example(
        "hour(period_start); rule",
        [
            (1, "negative_mean"),
            (2, "negative_count"),
            (3, "minutes_exceed_period"),
            (4, "no_observations"),
            (5, "odd_error_flag"),
            (6, "reference_without_type"),
        ],
        [
            make_reading(MONDAY + i * HOUR, **overrides)
            for i, overrides in enumerate(
                [
                    {
                        "flow_raw": -1,
                        "flow_obs": 0,
                        "flow_minutes": 60,
                        "reference_flow": "?",
                    },
                    {"speed_raw": -2},
                    {"flow_obs": -0.5},
                    {"speed_minutes": 60.1},
                    {"speed_obs": 0},
                    {"flow_error": 2},
                    {"reference_speed": -1},
                ]
            )
        ],
    ),
    "check_site_register": Example(
        "site_id; rule",
        [
            ("A", "unregistered"),
            ("b", "coordinates_missing"),
            ("c", "coordinates_invalid"),
            ("d", "outside_area"),
            ("d", "unknown_successor"),
        ],
        [make_reading(), make_reading(site_id="")],
        tables={
            "site_versions": [
                site("a", latitude=54.0, longitude=3.0, successor_id="b"),
                site("b", latitude=nan, longitude=999.0),
                *[site("c", latitude=90.1)] * 2,
                site("d", latitude=90.0, successor_id="A"),
            ]
        },
    ),
    "check_declared_period": Example(
        "batch_id; hour(declared_from); hour(declared_to); n_records; n_before; n_after; within_period",
        [("empty", None, None, 0, 0, 0, True), ("spring", 1, 3, 4, 1, 1, False)],
        deliveries=[
            (
                batch(
                    "spring",
                    period_from=utc("2025-03-30 00:00"),
                    period_to=utc("2025-03-30 01:00"),
                ),
                flows(at("2025-03-30"), [1, 1, None, 1, 1]),
            ),
            (batch("empty"), []),
        ],
    ),
    "duplicate_grain_report": Example(
        "direction; n_records; n_indexes; n_readings; conflicting",
        [(None, 2, 1, 1, False), ("oost", 2, 2, 2, True)],
        [
            make_reading(),
            make_reading(flow_raw="1e2", site_index=""),
            make_reading(direction="west"),
        ]
        + [make_reading(direction="oost", site_index=n, flow_raw=-n) for n in (1, 2)],
    ),
    "layer_reconciliation": Example(
        "batch_id; n_raw; n_hidden; n_quarantined; n_test; n_superseded; n_current",
        [
            ("b", 3, 0, 1, 0, 1, 1),
            ("failed", 1, 1, 0, 0, 0, 0),
            ("trial", 2, 0, 1, 1, 0, 0),
        ],
        flows(MONDAY, [1, 2, "?"], 0 * HOUR),
        [
            (batch("failed", status="failed"), [make_reading()]),
            (batch("trial", file_name=TEST_FILES[0]), flows(MONDAY, [1, "?"])),
        ],
    ),
    "request_completeness": Example(
        "site_id; days_ordered; days_delivered; days_available; fulfilled",
        [("A", 2, 2, 1, True), ("a", 2, 0, 0, False)],
        [make_reading()],
        [
            (
                batch("trial", file_name=TEST_FILES[0], request_id="r"),
                flows(MONDAY - DAY, [1, 1, 1, 1], DAY),
            )
        ],
        {
            "export_requests": [
                {
                    "request_id": "r",
                    "site_ids": ["A", "A", None, "a"],
                    "period_from": utc("2025-01-05 23:00"),
                    "period_to": utc("2025-01-07 22:59"),
                }
            ]
        },
    ),
    "audit_sample": Example(
        "stratum_size; record_id",
        [
            (1, md5(b"b:9").hexdigest()),
            *sorted((7, md5(b"b:%d" % n).hexdigest()) for n in range(2, 9))[:5],
        ],
        flows(MONDAY, [1] * 7 + [-1]),
    ),
    "payload_field_profile": Example(
        "payload_key; n_present; n_empty; n_distinct; n_number; n_time; min_number; max_length",
        [("A", 1, 1, 0, 0, 0, None, None), ("a", 5, 1, 3, 2, 1, -1, 16)],
        [
            '{"a":" -1"}',
            '{"a":"-1","A":null} ',
            '{"a":" "}',
            '{"a":"2025-01-01 00:00"}',
            '{"a":"}"}',
        ]
        + ['{"a":"1"}{"a":"2"}', '{"a":"1"} junk}', "[]"],
    ),
    "payload_schema_drift": Example(
        "batch_id; n_columns; previous_batch_id; added; removed",
        [
            ("w", 2, None, None, None),
            ("y", 2, "w", ["B"], ["b"]),
            ("z", 0, "y", [], ["B", "a"]),
        ],
        deliveries=[
            (batch("w"), ['{"a":null}', '{"b":"1"}']),
            (batch("x"), []),
            (batch("y"), ['{"B":"1","a":"1"}']),
            (batch("z"), ['{"a":"1"}{"a":"2"}']),
        ],
    ),
}

EXAMPLES = ANALYSIS_EXAMPLES | MODEL_EXAMPLES | AUDIT_EXAMPLES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    def run_example(name: str, data_dir) -> list[tuple]:
        example = EXAMPLES[name]
        deliveries = example.deliveries + [(batch("b"), example.payloads)] * bool(
            example.payloads
        )
        raw_records = [
            row
            for batch_row, payloads in deliveries
            for row in records(batch_row["batch_id"], payloads)
        ]
        batch_rows = [batch_row for batch_row, _ in deliveries]
        write_tables(
            data_dir,
            ingestion_batches=batch_rows,
            raw_records=raw_records,
            **example.tables,
        )
        return collect_sorted(
            discover_jobs()[name](spark, str(data_dir)), *example.shown.split(";")
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
