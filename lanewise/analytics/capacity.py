"""Peak traffic metrics for road capacity planning."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.functions.measures import flow_count, flow_sum, ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.models.variants import quarter_hours
from lanewise.operators.ranking import top_n_per_group


def design_hour_volume(
    hourly_df: DataFrame, rank: int = 30, min_reliable_hours: int = 28 * 24
) -> DataFrame:
    """Return the design hour, the ``rank``-th busiest complete hour, for each site and year.

    An hour is complete if it has usable flow for at least as many series as the site usually
    reports. ``lane_coverage`` and ``year_coverage`` are complete hours as a fraction of reported
    hours and of all hours in the year. ``k_factor`` is the design flow divided by average daily
    flow, computed by summing the mean of the complete hours for each hour of the day. Metrics with
    insufficient data are null. A row is ``reliable`` if all metrics are present and it has at
    least ``min_reliable_hours`` complete hours.
    """
    year_window = "PARTITION BY site_id, year"
    site_hours_df = hourly_df.groupBy(
        "site_id",
        *named(year="smallint(year(measure_date))"),
        "period_start",
        "measure_hour",
    ).agg(*named(n_series="count(*)", n_usable=flow_count(), flow=flow_sum()))
    ranked_df = (
        site_hours_df.repartition("site_id", "year")
        .selectExpr("*", f"count(*) OVER ({year_window}, n_series) AS n_alike")
        .selectExpr(
            "*",
            f"(max(struct(n_alike, n_series)) OVER ({year_window})).n_series AS usual",
        )
        .selectExpr("* EXCEPT (flow)", "IF(n_usable >= usual, flow, NULL) AS flow")
        .selectExpr(
            "*",
            f"row_number() OVER ({year_window} ORDER BY flow DESC, period_start) AS position",
        )
    )
    design_hour = f"max(IF(position = {rank} AND flow IS NOT NULL, struct(period_start, flow), NULL))"
    hour_of_day_df = ranked_df.groupBy("site_id", "year", "measure_hour").agg(
        *named(
            n="count(*)",
            n_complete="count(flow)",
            mean="avg(double(flow))",
            most="max(flow)",
            design=design_hour,
        )
    )
    yearly_df = hour_of_day_df.groupBy("site_id", "year").agg(
        *named(
            n_hours="sum(n_complete)",
            lane_coverage="sum(n_complete) / sum(n)",
            year_coverage="sum(n_complete) / (24 * dayofyear(make_date(year, 12, 31)))",
            design_hour="max(design).period_start",
            design_flow="max(design).flow",
            max_flow="max(most)",
            k_factor=ratio("max(design).flow", "IF(count(mean) = 24, sum(mean), NULL)"),
        )
    )
    return yearly_df.selectExpr(
        "*", f"k_factor IS NOT NULL AND n_hours >= {min_reliable_hours} AS reliable"
    )


def peak_hour_factor(facts_df: DataFrame) -> DataFrame:
    """Compute the peak hour factor per series and day from quarter-hour exports.

    The factor is the busiest hour's flow rate divided by that of its busiest quarter: 1 for uniform
    flow, 0.25 if all traffic falls in one quarter. Only hours with four usable quarters are included.
    """
    complete_hours_df = (
        quarter_hours(facts_df)
        .filter("is_total AND flow_usable AND site_id IS NOT NULL")
        .groupBy(*SERIES_KEY, "measure_date", "hour_start")
        .agg(*named(n_quarters="count(*)", rates="sum(flow)", quarter_flow="max(flow)"))
        .filter("n_quarters = 4")
    )
    peak_hours_df = top_n_per_group(
        complete_hours_df,
        [*SERIES_KEY, "measure_date"],
        ["rates DESC", "hour_start"],
        1,
    )
    return peak_hours_df.selectExpr(
        *SERIES_KEY,
        "measure_date",
        "hour_start",
        "double(rates) / 4 AS hour_flow",
        "quarter_flow",
        f"{ratio('rates', '4 * quarter_flow')} AS peak_hour_factor",
    )
