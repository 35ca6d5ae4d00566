"""Compare the generic operators with brute-force reference implementations."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewise.functions.geo import EARTH_RADIUS_M, METRES_PER_DEGREE, NETWORK_BOUNDS
from lanewise.operators import sequence, spatial, timeline
from lanewise.operators.graph import connected_components, follow_links
from lanewise.operators.quantiles import exact_quantiles
from tests.builders import HOUR, MONDAY, make_df, collect_sorted
from tests.comparison import assert_same_rows

POINT_SCHEMA = "id int, latitude double, longitude double"


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_pairs_within_distance(
    points: list[tuple], max_distance_m: float
) -> list[tuple]:
    lat, lon = np.radians([point[1:] for point in points]).T
    unit_vectors = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    chords = np.linalg.norm(unit_vectors[:, None] - unit_vectors[None], axis=2)
    within_distance = np.triu(
        2 * EARTH_RADIUS_M * np.arcsin(chords / 2) <= max_distance_m, 1
    )
    return [tuple(pair) for pair in np.argwhere(within_distance).tolist()]


def make_points_from_offsets(latitude: float, offsets_m: list[tuple]) -> list[tuple]:
    metres_per_degree_lon = METRES_PER_DEGREE * math.cos(math.radians(latitude))
    return [
        (
            point_id,
            latitude + north / METRES_PER_DEGREE,
            5 + east / metres_per_degree_lon,
        )
        for point_id, (east, north) in enumerate(offsets_m)
    ]


@pytest.mark.parametrize("crowded", [20, 10_000])
def test_splitting_skewed_groups_matches_native_window_functions(
    spark, setting, crowded
):
    rng = random.Random(1)
    keys = [None, "hot", "hot", "hot", *map(str, range(6))]
    rows = [(rng.choice(keys), n, rng.choice([None, *range(500)])) for n in range(200)]
    df = make_df(spark, rows, "key string, n int, value int")
    setting(sequence.SKEW_THRESHOLD_SETTING, crowded)
    actual_df = sequence.with_window_columns(
        df,
        ["key"],
        [F.desc("n")],
        earlier=sequence.sum_before("value"),
        least=sequence.min_before("value"),
        whole=sequence.group_sum("value"),
        before=sequence.previous_row("value"),
        after=sequence.next_row("n"),
    )
    ordered_window = "PARTITION BY key ORDER BY n DESC"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert collect_sorted(actual_df) == collect_sorted(
        df,
        "*",
        f"coalesce(sum(value) OVER ({preceding_window}), 0)",
        f"min(value) OVER ({preceding_window})",
        "sum(value) OVER (PARTITION BY key)",
        f"lag(struct(value)) OVER ({ordered_window})",
        f"lead(struct(n)) OVER ({ordered_window})",
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark):
    actual_df = sequence.with_global_row_number(spark.range(1_000), [F.desc("id")])
    assert_same_rows(
        actual_df, spark.range(1_000).selectExpr("id", "1000 - id AS position")
    )


def test_weighted_quantile_on_exact_boundary_returns_lower_value(spark):
    df = make_df(
        spark,
        [(1, 10, 14), (1, 10, 1), (1, 20, 35), (1, 30, 50)],
        "key int, x int, w int",
    )
    percentiles = {f"p{percent}": percent for percent in (15, 16, 50, 51, 100)}
    assert collect_sorted(exact_quantiles(df, ["key"], "x", percentiles, "w")) == [
        (1, 10, 20, 20, 30, 30)
    ]


def test_follow_links_resolves_terminal_nodes_and_detects_cycles(spark):
    links = {n: n + 1 for n in range(1_000)} | {
        1_000: None,
        -1: -1,
        -2: -3,
        -3: -4,
        -4: -2,
        -5: -4,
    }
    links |= {n: 500 for n in range(2_000, 2_500)}
    expected = [
        (
            (node, None, None)
            if node < 0
            else (node, 1_000, 1_000 - node if node <= 1_000 else 501)
        )
        for node in sorted(links)
    ]
    assert (
        collect_sorted(
            follow_links(make_df(spark, list(links.items()), "node int, link int"))
        )
        == expected
    )


def test_connected_components_of_shuffled_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(599, n) for n in range(300, 600)]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(200)]
    expected = [
        pair
        for pair in reference_connected_components(range(900), edges).items()
        if pair[0] != pair[1]
    ]
    assert (
        collect_sorted(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize("latitude", [50.0, 53.9])
def test_nearby_pairs(spark, latitude):
    rng = random.Random(3)
    points = make_points_from_offsets(
        latitude, [(rng.uniform(0, 9e3), rng.uniform(0, 9e3)) for _ in range(150)]
    )
    indexed_df = spatial.with_search_cells(
        make_df(spark, points, POINT_SCHEMA), 2_000, NETWORK_BOUNDS
    )
    actual_df = spatial.nearby_pairs(indexed_df, "id", 2_000)
    assert collect_sorted(actual_df, "a.id", "b.id") == reference_pairs_within_distance(
        points, 2_000
    )


def scattered(chance: random.Random) -> list[tuple]:
    return [(chance.uniform(0, 2_000), chance.uniform(0, 2_000)) for _ in range(400)]


def crowded_lines(chance: random.Random) -> list[tuple]:
    """Return offsets on dense diagonal lines spaced just under and just over the clustering distance."""
    return [
        ((along := chance.uniform(0, 40)) + across * math.sqrt(2), along)
        for across in (0, 99.99, 200.1, 300.4)
        for _ in range(300)
    ] + [(0, 0)] * 200


@pytest.mark.parametrize(
    ("latitude", "layout"),
    [(50.0, scattered), (53.9, scattered), (52.0, crowded_lines)],
)
def test_cluster_points(spark, latitude, layout):
    points = make_points_from_offsets(latitude, layout(random.Random(4)))
    expected = reference_connected_components(
        range(len(points)), reference_pairs_within_distance(points, 100)
    )
    actual_df = spatial.cluster_points(
        make_df(spark, points, POINT_SCHEMA), 100, NETWORK_BOUNDS
    )
    assert 1 < len(set(expected.values())) < len(points)
    assert collect_sorted(actual_df, "id", "min(id) OVER (PARTITION BY place)") == list(
        expected.items()
    )


def test_merged_intervals_and_neighbour_pairs_span_month_boundaries(spark):
    rng, step = random.Random(9), 200 * HOUR
    rows = [
        (
            series,
            MONDAY + n * step,
            MONDAY + (n + 1) * step,
            int(rng.random() < 0.15),
            1,
        )
        for series in (None, "a", "b")
        for n in range(150)
        if rng.random() < (0.2 if series == "b" else 0.9)
    ]
    runs = []
    for series, start, stop, state, _ in rows:
        if runs and (runs[-1][0], *runs[-1][1:4:2]) == (series, state, start):
            runs[-1] = (*runs[-1][:3], stop, runs[-1][4] + 1)
        else:
            runs.append((series, state, start, stop, 1))
    df = make_df(
        spark,
        rows,
        "series string, start timestamp_ntz, stop timestamp_ntz, state int, n int",
    )

    merged_df = timeline.merge_contiguous_intervals(
        df, ["series"], "start", "stop", {"n": "sum"}, ["state"], keep="n >= 2"
    )
    assert set(collect_sorted(merged_df)) == {run for run in runs if run[4] >= 2}
    gaps_df = timeline.neighbour_pairs(
        df, ["series"], "start", ["stop"], keep="previous.stop < start"
    )
    assert collect_sorted(gaps_df, "series", "previous.stop", "start") == [
        (current[0], previous[2], current[1])
        for previous, current in itertools.pairwise(rows)
        if previous[0] == current[0] and previous[2] < current[1]
    ]
