"""Traffic aggregates by road, location and site, joined with the site register.

Hourly rows are pre-aggregated per site before any join, so large interchanges do not cause
join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.analytics.patterns import MONTH_START
from lanewise.functions import measures
from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio
from lanewise.models import sites
from lanewise.operators.ranking import top_n_per_group

_WEIGHTED_SPEED = ratio("sum(speed_numerator)", "sum(speed_weight)")


def _aggregate_site_days(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy("site_id", "measure_date").agg(
        *named(
            n_hours="count(*)",
            n_flow_hours=measures.flow_count(),
            flow_sum=measures.flow_sum(),
            speed_numerator=measures.speed_numerator(),
            speed_weight=measures.speed_weight(),
        )
    )


def road_direction_daily(hourly_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Aggregate daily flow and speed per road and direction, using the site version valid on each day."""
    road_columns = ["road_number", "direction"]
    site_days_df = sites.with_site_version_as_of(
        _aggregate_site_days(hourly_df), register_df, *road_columns
    )
    return site_days_df.groupBy("measure_date", *road_columns).agg(
        *named(
            n_sites="count(*)",
            n_hours="sum(n_hours)",
            n_flow_hours="sum(n_flow_hours)",
            flow_mean=ratio("sum(flow_sum)", "sum(n_flow_hours)"),
            weighted_speed=_WEIGHTED_SPEED,
        )
    )


def stitched_site_history(hourly_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Build one daily history per location by combining sites with their successors.

    A site that is unregistered, or whose successor chain has a cycle, is treated as its own location.
    """
    return (
        _aggregate_site_days(hourly_df)
        .join(sites.site_succession(register_df), "site_id", "left")
        .groupBy(*named(location_id="coalesce(final_site_id, site_id)"), "measure_date")
        .agg(
            *named(
                n_sites="count(*)",
                n_flow_hours="sum(n_flow_hours)",
                flow_sum=measures.sum_of_sums("flow_sum"),
                weighted_speed=_WEIGHTED_SPEED,
            )
        )
    )


def busiest_sites(
    hourly_df: DataFrame, register_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sites by usable flow for each month, with their current name and road."""
    monthly_df = (
        hourly_df.filter("flow_usable")
        .groupBy("site_id", F.expr(MONTH_START))
        .agg(
            *named(
                total_flow="sum(flow)",
                n_days="bigint(bit_count(bit_or(shiftleft(1L, day(measure_date)))))",
            )
        )
    )
    top_sites_df = top_n_per_group(
        monthly_df, ["month_start"], ["total_flow DESC", "site_id"], top_n
    )
    return top_sites_df.join(
        sites.current_sites(register_df), "site_id", "left"
    ).select(
        "month_start",
        "position",
        "site_id",
        "site_name",
        "road_number",
        "total_flow",
        "n_days",
    )
