"""Detect readings that indicate a sensor fault rather than a change in traffic."""

from pyspark.sql import DataFrame

from lanewise.analytics.peers import PEER_WINDOW, with_peer_keys
from lanewise.functions.clock import month_start
from lanewise.functions.expressions import named
from lanewise.functions.geo import NETWORK_BOUNDS, BoundingBox
from lanewise.functions.measures import ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.models.sites import current_sites
from lanewise.operators.lineage import checkpoint
from lanewise.operators.spatial import nearby_pairs, with_search_cells
from lanewise.operators.timeline import merge_contiguous_intervals


def sensor_fault_runs(hours: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find contiguous runs with no usable flow (``outage``) or a constant positive flow (``stuck``)."""
    runs = merge_contiguous_intervals(
        hours.selectExpr(
            "*", "IF(flow_usable, flow, NULL) AS stuck_flow", "1L AS n_hours"
        ),
        SERIES_KEY,
        "period_start",
        "period_end",
        folds={"n_hours": "sum"},
        same=["stuck_flow"],
        keep=f"n_hours >= {min_hours} AND NOT stuck_flow <=> 0",
    )
    return runs.selectExpr(
        *SERIES_KEY,
        "period_start AS run_start",
        "period_end AS run_end",
        "IF(stuck_flow IS NULL, 'outage', 'stuck') AS kind",
        "n_hours",
        "stuck_flow",
    )


def flow_anomalies(
    hours: DataFrame, min_peers: int = 8, max_deviations: int = 6
) -> DataFrame:
    """Find outliers among each peer group's usable hourly flows using the median absolute deviation (MAD)."""

    def with_lower_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        is_median_row = f"row_number() OVER ({PEER_WINDOW} ORDER BY {value_expr}) = (n_peers + 1) DIV 2"
        marked = df.selectExpr(
            "*", f"IF({is_median_row}, {value_expr}, NULL) AS middle"
        )
        return marked.selectExpr(
            *df.columns, f"max(middle) OVER ({PEER_WINDOW}) AS {output_col}"
        )

    peers = (
        with_peer_keys(hours.filter("flow_usable"))
        .selectExpr("*", "deviation IS NOT NULL AS explained")
        .selectExpr("*", f"count(*) OVER ({PEER_WINDOW}) AS n_peers")
        .filter(f"n_peers >= {min_peers}")
    )
    peers_with_median = with_lower_median(peers, "flow", "typical_flow")
    return (
        with_lower_median(peers_with_median, "abs(flow - typical_flow)", "mad")
        .filter(f"mad > 0 AND abs(flow - typical_flow) > {max_deviations} * mad")
        .selectExpr(
            *SERIES_KEY,
            "period_start",
            "flow",
            "typical_flow",
            "CAST(mad AS decimal(18,6)) AS mad",
            f"{ratio('flow - typical_flow', 'mad')} AS score",
            "explained",
        )
    )


def neighbour_flow_agreement(
    hours: DataFrame,
    register: DataFrame,
    radius_m: float = 2_000,
    min_hours: int = 24,
    bounds: BoundingBox = NETWORK_BOUNDS,
) -> DataFrame:
    """Compute the correlation and ratio of hourly flow for nearby sites on the same road.

    Site pairs are computed once from the register, then joined to one map of flows per site and
    month. This limits skew by distributing a dense junction's work across its sites and months.
    """
    # Flows scaled to integer millionths are exact as doubles, so equal means stay equal for any lane count.
    flows = checkpoint(
        hours.filter("flow_usable")
        .groupBy("site_id", "period_start")
        .agg(*named(flow="double(sum(flow) * 1000000) / count(*)"))
        .groupBy("site_id", *named(month=month_start("date(period_start)")))
        .agg(*named(flows="map_from_entries(collect_list(struct(period_start, flow)))"))
    )
    sites = (
        current_sites(register)
        .filter(f"road_number IS NOT NULL AND {bounds.holds()}")
        .select("site_id", "road_number", "latitude", "longitude")
        .join(flows, "site_id", "left_semi")
    )
    cells = with_search_cells(checkpoint(sites), radius_m, bounds, ["road_number"])
    pairs = nearby_pairs(cells, "site_id", radius_m, ["road_number"]).selectExpr(
        "a.site_id AS site_a", "b.site_id AS site_b", "a.road_number", "distance_m"
    )
    shared_hours = (
        pairs.join(flows.toDF("site_a", "month", "flows_a"), "site_a")
        .join(flows.toDF("site_b", "month", "flows_b"), ["site_b", "month"])
        .selectExpr(
            *pairs.columns,
            "inline(map_values(map_zip_with(flows_a, flows_b, (_, a, b) -> struct(a, b))))",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    correlation = ratio("covar_pop(a, b)", "stddev_pop(a) * stddev_pop(b)")
    aggregations = named(
        n_hours="count(*)",
        correlation=f"IF(min(a) < max(a) AND min(b) < max(b), {correlation}, NULL)",
        flow_ratio=ratio("sum(a)", "sum(b)"),
    )
    return (
        shared_hours.groupBy(*pairs.columns)
        .agg(*aggregations)
        .filter(f"n_hours >= {min_hours}")
    )
