"""Tests that injected traffic jams and sensor miscalibrations are detected without false positives."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from lanewise.analytics import queries
from lanewise.analytics.calibration import sensor_level_shifts
from lanewise.analytics.jams import (
    CarriagewayLayout,
    RegisterRoadLayout,
    congestion_spread,
)
from lanewise.functions.geo import METRES_PER_DEGREE
from lanewise.models.layers import Layers
from lanewise.sources.schemas import SITE_POSITIONS, SITE_VERSIONS
from tests.builders import (
    HOUR,
    MONDAY,
    make_df,
    make_total_hours,
    make_reading,
    site,
    collect_sorted,
)


def at(site_id: str, kilometre: float, **overrides) -> dict:
    latitude = 52 + 1_000 * kilometre / METRES_PER_DEGREE
    return site(
        site_id,
        **{"location_code": int(10 * kilometre), "latitude": latitude, **overrides},
    )


def test_congestion_spread_identifies_jam_origin(spark):
    congested_hours_by_site = [
        (at("head", 3), [7, 8, 9, 20]),
        (at("middle", 2), [8, 9, 20]),
        (at("tail", 1), [10]),
        (at("clear", 0), []),
        (at("far away", 9), [8]),
        (at("oncoming", 2, direction="zuid"), [8]),
        (at("misplaced", 2, latitude=0.0), [8]),
    ]
    payloads = [
        make_reading(
            MONDAY + hour * HOUR,
            site_id=site_row["site_id"],
            speed_raw=30 if hour in congested_hours else 100,
        )
        for site_row, congested_hours in [
            *congested_hours_by_site,
            (site("unregistered"), [8]),
        ]
        for hour in range(24)
    ]
    sites_df = make_df(
        spark, [site_row for site_row, _ in congested_hours_by_site] * 2, SITE_VERSIONS
    )
    assert collect_sorted(
        congestion_spread(
            make_total_hours(spark, payloads), RegisterRoadLayout(sites_df)
        ),
        "hour(jam_start)",
        "origin_site_id",
        "hour(jam_end)",
        "n_sites",
        "n_site_hours",
        "round(spread_m)",
        "farthest_site_id",
        "hours_to_farthest",
    ) == [
        (7, "head", 11, 3, 6, 2_000, "tail", 3),
        *(
            (8, site_id, 9, 1, 1, 0, site_id, 0)
            for site_id in ("far away", "misplaced", "oncoming", "unregistered")
        ),
        (20, "head", 21, 2, 2, 1_000, "middle", 0),
    ]


@pytest.mark.parametrize("by_metres", [False, True])
def test_jam_splits_at_free_flow_site_but_not_at_offline_distant_or_future_site(
    spark, by_metres
):
    kilometres = {
        "a": 0,
        "free": 1,
        "b": 2,
        "c": 20,
        "silent": 21,
        "d": 22,
        "far": 80,
        "moved": 40,
    }
    move_date = date(2025, 2, 1)
    if by_metres:
        positions = [
            (site_id, 1, None, 1, 1_000 * kilometre)
            for site_id, kilometre in kilometres.items()
        ]
        layout = CarriagewayLayout(
            make_df(
                spark, [*positions, ("moved", 2, move_date, 1, 21_500)], SITE_POSITIONS
            )
        )
    else:
        site_rows = [
            at(site_id, kilometre)
            for site_id, kilometre in kilometres.items()
            if site_id != "far"
        ]
        site_rows += [
            at("far", 80, location_code=205),
            at("moved", 21.5, version=2, valid_from=move_date),
        ]
        layout = RegisterRoadLayout(make_df(spark, site_rows, SITE_VERSIONS))
    payloads = [
        make_reading(
            MONDAY + hour * HOUR,
            site_id=site_id,
            speed_raw=100 if hour < 23 or site_id in ("free", "moved") else 30,
        )
        for site_id in kilometres
        for hour in range(10 if site_id == "silent" else 24)
    ]
    assert collect_sorted(
        congestion_spread(make_total_hours(spark, payloads), layout),
        "origin_site_id",
        "n_sites",
        "round(spread_m)",
    ) == [
        ("a", 1, 0),
        ("b", 1, 0),
        ("d", 2, 2_000),
        ("far", 1, 0),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_each_congested_site_hour_belongs_to_exactly_one_jam(spark, request, data):
    congested_hours = request.getfixturevalue(f"{data}_sql").query(
        "SELECT DISTINCT site_id, period_start FROM free_speed_hours WHERE speed < 0.6 * free_speed"
    )
    jams = queries.congestion_spread(
        spark, request.getfixturevalue(f"{data}_dir")
    ).collect()
    assert sum(jam.n_site_hours for jam in jams) == congested_hours.num_rows
    assert len({(jam.origin_site_id, jam.jam_start) for jam in jams}) == len(jams)
    assert any(jam.n_sites > 1 and jam.spread_m > 0 for jam in jams)


def test_distinguishes_sensor_shifts_from_traffic_shifts(spark):
    def make_step(factor: float):
        return lambda day: factor if day >= 14 else 1

    level_fns = {
        ("jumps", "W1"): make_step(1.4),
        ("refitted", "W2"): make_step(0.6),
        ("drifts", "W3"): lambda day: 0.5 ** (day / 27),
        ("slight", "W4"): make_step(1.05),
        **{(f"diverted{n}", "W5"): make_step(1.5) for n in range(3)},
        **{(f"steady{n}", f"W{n % 4 + 1}"): make_step(1) for n in range(8)},
    }
    rng = random.Random(6)

    def simulate_flow(level_fn, hour: int) -> float:
        holiday_factor = 0.6 if hour // 24 >= 21 else 1
        return (
            (200 + 20 * (hour % 24))
            * holiday_factor
            * level_fn(hour // 24)
            * rng.uniform(0.9, 1.1)
        )

    payloads = [
        make_reading(
            MONDAY + hour * HOUR,
            site_id=site_id,
            lane="",
            flow_raw=simulate_flow(level_fn, hour),
        )
        for (site_id, _), level_fn in level_fns.items()
        for hour in range(28 * 24)
        if rng.random() < 0.9
    ] + [
        make_reading(MONDAY + hour * HOUR, site_id="dead", flow_raw=0)
        for hour in range(28 * 24)
    ]
    site_rows = [
        site(site_id, road_number=road, equipment="lus") for site_id, road in level_fns
    ]
    site_rows += [
        site(
            "refitted",
            2,
            road_number="W2",
            equipment="radar",
            valid_from=date(2025, 1, 20),
        )
    ]

    shifts_df = sensor_level_shifts(
        make_total_hours(spark, payloads), make_df(spark, site_rows, SITE_VERSIONS)
    )
    assert collect_sorted(
        shifts_df.filter("verdict IN ('steady', 'traffic')"), "site_id", "verdict"
    ) == [
        *((f"diverted{n}", "traffic") for n in range(3)),
        ("slight", "steady"),
        *((f"steady{n}", "steady") for n in range(8)),
    ]
    flagged_df = shifts_df.filter("verdict NOT IN ('steady', 'traffic')")
    assert collect_sorted(
        flagged_df,
        "site_id",
        "verdict",
        "shift_date",
        "level_ratio",
        "register_changed",
    ) == [
        ("dead", "zero", date(2025, 1, 6), 0, False),
        ("drifts", "drift", date(2025, 1, 6), pytest.approx(0.5, abs=0.05), False),
        ("jumps", "jump", date(2025, 1, 20), pytest.approx(1.4, abs=0.05), False),
        ("refitted", "jump", date(2025, 1, 20), pytest.approx(0.6, abs=0.05), True),
    ]


def get_level_shift_verdicts(
    spark, level_fns: dict, road_of=lambda site_id: site_id
) -> list[tuple]:
    rng = random.Random(8)
    payloads = [
        make_reading(
            MONDAY + hour * HOUR,
            site_id=site_id,
            flow_raw=level_fn(hour // 24) * rng.uniform(290, 310),
        )
        for site_id, level_fn in level_fns.items()
        for hour in range(0, 28 * 24, 3)
    ]
    sites_df = make_df(
        spark,
        [site(site_id, road_number=road_of(site_id)) for site_id in level_fns],
        SITE_VERSIONS,
    )
    return collect_sorted(
        sensor_level_shifts(make_total_hours(spark, payloads), sites_df),
        "site_id",
        "verdict",
        "day(shift_date)",
    )


@pytest.mark.parametrize("n_sites", [2, 3, 7, 8, 50])
def test_network_wide_drop_is_not_flagged_at_any_network_size(spark, n_sites):
    level_fns = dict.fromkeys(
        map(str, range(n_sites)), lambda day: 0.6 if day >= 14 else 1
    )
    assert [
        verdict for _, verdict, _ in get_level_shift_verdicts(spark, level_fns)
    ] == ["steady"] * n_sites


def test_classifies_every_series_and_detects_jump_during_roadworks(spark):
    def get_roadworks_level(day: int) -> float:
        return 0.4 if day >= 7 else 1

    level_fns = {
        "falls": lambda day: int(day < 20),
        "never usable": lambda day: -1,
        "one bad day": lambda day: int(day != 27),
        "short": lambda day: 1 if day < 3 else -1,
        **dict.fromkeys(["p", "q", "r"], lambda day: 1),
        "works": get_roadworks_level,
        "works and jump": lambda day: get_roadworks_level(day)
        * (1.3 if day >= 18 else 1),
        "works too": get_roadworks_level,
    }
    assert get_level_shift_verdicts(
        spark, level_fns, road_of=lambda site_id: site_id[0]
    ) == [
        ("falls", "zero", 26),
        ("never usable", "insufficient_data", None),
        *((site_id, "steady", None) for site_id in ("one bad day", "p", "q", "r")),
        ("short", "insufficient_data", None),
        ("works", "traffic", 13),
        ("works and jump", "jump", 24),
        ("works too", "traffic", 13),
    ]


def test_jump_with_outlier_days_is_not_classified_as_drift(spark):
    level_fns = {
        "jumps": lambda day: 0.35 if day in (11, 12, 15) else 0.4 if day >= 20 else 1,
        **dict.fromkeys("pqr", lambda day: 1),
    }
    assert get_level_shift_verdicts(spark, level_fns)[0] == ("jumps", "jump", 26)


def test_detects_jumps_injected_into_sample_data(spark, sample_dir, sample_sql):
    longest_series = sample_sql.query("""
        SELECT site_id, quantile_disc(measure_date, 0.6) AS since FROM site_flows
        GROUP BY site_id ORDER BY count(*) DESC LIMIT 3
    """).to_pylist()
    shift_dates = {row["site_id"]: row["since"] for row in longest_series}
    shift_condition = " OR ".join(
        f"site_id = '{site_id}' AND measure_date >= '{day}'"
        for site_id, day in shift_dates.items()
    )
    layers = Layers(spark, sample_dir)
    miscalibrated_df = layers.total_hours().withColumn(
        "flow", F.expr(f"IF({shift_condition}, 0.6, 1) * flow")
    )

    shifts_df = sensor_level_shifts(miscalibrated_df, layers.site_versions).filter(
        "verdict IN ('jump', 'drift')"
    )
    assert set(collect_sorted(shifts_df, "site_id", "shift_date")) == set(
        shift_dates.items()
    )
