"""Congestion episodes and delay metrics per series."""

from pyspark.sql import DataFrame

from lanewise.functions.clock import month_start
from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.joins import materialize_lookup, join_null_safe
from lanewise.operators.lineage import materialize
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.timeline import merge_contiguous_intervals

FREE_FLOW_SPEED_PERCENTILE = 85
CONGESTION_THRESHOLD_PERCENT = 60
IS_CONGESTED = f"100 * speed < {CONGESTION_THRESHOLD_PERCENT} * free_speed"

_PERIOD = ("period_start", "period_end")


def with_free_flow_speed(hourly_df: DataFrame) -> DataFrame:
    """Return hours with a usable ``speed``, adding usable flow (``vehicles``) and the series' free-flow speed."""
    speeds_df = materialize(
        hourly_df.filter("speed_usable").selectExpr(
            *SERIES_KEY,
            *_PERIOD,
            "measure_date",
            "speed",
            "IF(flow_usable, flow, NULL) AS vehicles",
        )
    )
    free_flow_df = exact_quantiles(
        speeds_df, SERIES_KEY, "speed", {"free_speed": FREE_FLOW_SPEED_PERCENTILE}
    )
    return join_null_safe(speeds_df, materialize_lookup(free_flow_df), SERIES_KEY)


def congestion_episodes(hourly_df: DataFrame) -> DataFrame:
    """Merge each series' consecutive congested hours into episodes with a duration and vehicle count."""
    episodes_df = merge_contiguous_intervals(
        with_free_flow_speed(hourly_df)
        .filter(IS_CONGESTED)
        .selectExpr("*", "1L AS n_hours"),
        SERIES_KEY,
        *_PERIOD,
        folds={
            "n_hours": "sum",
            "free_speed": "max",
            "speed": "min",
            "vehicles": "sum",
        },
    )
    return episodes_df.selectExpr(
        *SERIES_KEY,
        "period_start AS episode_start",
        "period_end AS episode_end",
        "n_hours",
        "free_speed",
        "speed AS min_speed",
        "CAST(vehicles AS decimal(28,6)) AS vehicles",
    )


def travel_time_reliability(hourly_df: DataFrame) -> DataFrame:
    """Summarize the ratio of actual to free-flow travel time per series and month.

    ``travel_time_index`` is the mean hourly ratio and ``planning_time_index`` is its 95th
    percentile. ``lost_hours_per_km`` is the total delay across all vehicles. Zero-speed hours
    have an infinite ratio, so they are included in the percentile but excluded from the mean
    and sum, and are counted separately.
    """
    travel_time_ratio = (
        f"IF(speed = 0, double('inf'), greatest({ratio('free_speed', 'speed')}, 1))"
    )
    by_series_month = (
        with_free_flow_speed(hourly_df)
        .selectExpr("*", f"{travel_time_ratio} AS stretch")
        .groupBy(
            *SERIES_KEY, *named(month_start=month_start("measure_date")), "free_speed"
        )
    )
    return by_series_month.agg(
        *named(
            n_hours="count(*)",
            n_standstill_hours="count_if(speed = 0)",
            travel_time_index="avg(stretch) FILTER (WHERE speed > 0)",
            planning_time_index="percentile_disc(0.95) WITHIN GROUP (ORDER BY stretch)",
            lost_hours_per_km=ratio(
                "sum(vehicles * (stretch - 1)) FILTER (WHERE speed > 0)", "free_speed"
            ),
        )
    )
