"""Aggregate point measurements into carriageway-level metrics."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.models.sites import with_site_position_as_of


def carriageway_travel_time(
    hourly_df: DataFrame, positions_df: DataFrame, max_distance_m: int = 3_000
) -> DataFrame:
    """Compute measured length, travel time and vehicle kilometres per carriageway and hour.

    Adjacent sites with a usable speed in that hour form a segment if they are at most
    ``max_distance_m`` apart, so sites without data are skipped. Each half of a segment uses the
    nearer site's mean speed and total flow. A zero speed makes the hour's travel time null, and
    a site with a missing lane flow contributes no vehicle kilometres.
    """
    by_site_hour = hourly_df.filter("speed_usable").groupBy(
        "site_id", "measure_date", "period_start"
    )
    readings_df = by_site_hour.agg(
        *named(
            speed="avg(double(speed))",
            flow="IF(every(flow_usable), double(sum(flow)), NULL)",
        )
    )
    over_clause = (
        "OVER (PARTITION BY carriageway_id, period_start ORDER BY position_m, site_id)"
    )
    segments_df = (
        with_site_position_as_of(readings_df, positions_df)
        .filter("carriageway_id IS NOT NULL")
        .selectExpr(
            "carriageway_id",
            "period_start",
            f"try_subtract(lead(position_m) {over_clause}, position_m) AS metres",
            f"array(struct(speed, flow), lead(struct(speed, flow)) {over_clause}) AS ends",
        )
        .filter(f"metres > 0 AND metres <= {max_distance_m}")
    )
    half_segments_df = segments_df.selectExpr("*", "metres / 2 AS half", "inline(ends)")
    return half_segments_df.groupBy("carriageway_id", "period_start").agg(
        *named(
            n_stretches="count(*) DIV 2",
            length_m="sum(metres) DIV 2",
            travel_minutes="IF(min(speed) > 0, 60 * sum(try_divide(half / 1000, speed)), NULL)",
            standstill_m="sum(IF(speed = 0, half, 0))",
            flow_length_m="sum(IF(flow IS NULL, NULL, half))",
            vehicle_km="sum(flow * half / 1000)",
        )
    )
