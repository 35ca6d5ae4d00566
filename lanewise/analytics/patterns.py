"""Traffic patterns: volume, time profiles, vehicle mix and speed distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.analytics.peers import SERIES_HOUR_KEYS, SAME_HOUR_WINDOW, with_peer_keys
from lanewise.functions import measures
from lanewise.functions.clock import calendar_parts, is_workday, month_start
from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.quantiles import exact_quantiles

MONTH_START = f"{month_start('measure_date')} AS month_start"

_HAS_REQUIRED_KEYS = "measure_date IS NOT NULL AND site_id IS NOT NULL"


def weekly_profile(hourly_df: DataFrame) -> DataFrame:
    """Compute typical flow and speed per series and hour of the week. Each group has one input row per week."""
    ordered_window = f"{SAME_HOUR_WINDOW}, iso_weekday ORDER BY flow_usable DESC, flow"
    unbounded_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    median_offset = f"2 * row_number() OVER ({ordered_window}) - count_if(flow_usable) OVER ({unbounded_window})"
    metrics = {
        "n_flow_hours": measures.flow_count(),
        "flow_mean": measures.flow_mean(),
        "flow_median": "avg(IF(flow_usable AND past_middle IN (0, 1, 2), double(flow), NULL))",
        "weighted_speed": measures.weighted_speed(),
    }
    return (
        with_peer_keys(hourly_df)
        .selectExpr(
            "*", f"{calendar_parts('measure_date')['iso_weekday']} AS iso_weekday"
        )
        .selectExpr("*", f"{median_offset} AS past_middle")
        .groupBy(*SERIES_HOUR_KEYS, "iso_weekday")
        .agg(*named(**metrics))
        .select(*SERIES_KEY, "iso_weekday", "measure_hour", *metrics)
    )


def peak_hours(hourly_df: DataFrame) -> DataFrame:
    """Return the AM and PM peak hours per site and day, breaking ties by earliest hour."""
    day_window = "PARTITION BY site_id, measure_date"
    return (
        hourly_df.filter("flow_usable")
        .groupBy("site_id", "measure_date", "period_start")
        .agg(*named(peak_flow="sum(flow)", n_series="count(*)"))
        .selectExpr(
            "*",
            "IF(hour(period_start) < 12, 'am', 'pm') AS half",
            f"sum(peak_flow) OVER ({day_window}) AS day_flow",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({day_window}, half ORDER BY peak_flow DESC, period_start) AS n",
        )
        .filter("n = 1")
        .selectExpr(
            "site_id",
            "measure_date",
            "half",
            "period_start AS peak_start",
            "peak_flow",
            "n_series",
            f"{ratio('peak_flow', 'day_flow')} AS day_share",
        )
    )


def rolling_trend(daily_df: DataFrame) -> DataFrame:
    """Compute rolling metrics over calendar days and the week-over-week flow ratio per series."""

    def over_clause(start_days_ago: int, end_days_ago: int = 0) -> str:
        return (
            f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY measure_date"
            f" RANGE BETWEEN {start_days_ago} PRECEDING AND {end_days_ago} PRECEDING)"
        )

    def rolling_ratio(numerator: str, denominator: str, n_days: int) -> str:
        return ratio(
            f"sum(double({numerator})) {over_clause(n_days - 1)}",
            f"sum({denominator}) {over_clause(n_days - 1)}",
        )

    metrics = named(
        days_7d=f"count(*) {over_clause(6)}",
        flow_mean_7d=rolling_ratio("flow_sum", "n_flow_hours", 7),
        flow_mean_28d=rolling_ratio("flow_sum", "n_flow_hours", 28),
        speed_7d=rolling_ratio("speed_numerator", "speed_weight", 7),
        week_ratio=ratio("flow_mean", f"max(flow_mean) {over_clause(7, 7)}"),
    )
    return daily_df.filter(_HAS_REQUIRED_KEYS).select(
        *SERIES_KEY, "measure_date", *metrics
    )


def average_daily_traffic(daily_df: DataFrame) -> DataFrame:
    """Compute monthly average daily traffic per series from days with all 24 hours usable."""
    is_complete = "n_flow_hours = 24"
    on_workday = is_workday("measure_date")
    metrics = named(
        n_days="count(*)",
        n_complete_days=f"count_if({is_complete})",
        workday_traffic=f"avg(IF({is_complete} AND {on_workday}, double(flow_sum), NULL))",
        weekend_traffic=f"avg(IF({is_complete} AND NOT {on_workday}, double(flow_sum), NULL))",
    )
    return (
        daily_df.filter(_HAS_REQUIRED_KEYS)
        .groupBy(*SERIES_KEY, F.expr(MONTH_START))
        .agg(*metrics)
        .selectExpr(
            "*", "(5 * workday_traffic + 2 * weekend_traffic) / 7 AS daily_traffic"
        )
    )


def category_shares(facts_df: DataFrame) -> DataFrame:
    """Compute each vehicle category's daily share of total lane flow, using hours where both were measured."""
    lane_hour_window = "PARTITION BY period_start, site_id, lane"
    metrics = named(
        n_hours="count(*)",
        category_flow=measures.sum_of_sums("flow"),
        total_flow=measures.sum_of_sums("total"),
        share=ratio("sum(flow)", "sum(total)"),
    )
    return (
        facts_df.filter("is_full_hour AND flow_usable")
        .filter("site_id IS NOT NULL AND vehicle_category IS NOT NULL")
        .groupBy(
            "site_id",
            "lane",
            "measure_date",
            "period_start",
            "vehicle_category",
            "is_total",
        )
        .agg(*named(flow="sum(flow)"))
        .selectExpr(
            "*", f"max(IF(is_total, flow, NULL)) OVER ({lane_hour_window}) AS total"
        )
        .filter("NOT is_total AND total IS NOT NULL")
        .groupBy("site_id", "lane", "measure_date", "vehicle_category")
        .agg(*metrics)
    )


def speed_percentiles(hourly_df: DataFrame) -> DataFrame:
    """Compute exact monthly speed percentiles per site, weighted by observation count."""
    return exact_quantiles(
        hourly_df.filter(measures.HAS_SPEED_WEIGHT).selectExpr("*", MONTH_START),
        ["site_id", "month_start"],
        measures.SPEED_VALUE,
        {"v15": 15, "v50": 50, "v85": 85},
        weight="speed_obs",
        sums={"n_hours": "1", "total_weight": "speed_obs"},
    ).withColumn("total_weight", F.expr("CAST(total_weight AS decimal(28,6))"))
