"""Time series completeness: gap detection, interpolation and calendar coverage."""

from pyspark.sql import DataFrame

from lanewise.functions.clock import hours_between
from lanewise.functions.expressions import named
from lanewise.functions.measures import percentage
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.timeline import neighbour_pairs


def missing_hour_gaps(hourly_df: DataFrame) -> DataFrame:
    """Find gaps between delivered hours (usable or not) that can be requested for backfill."""
    gaps_df = neighbour_pairs(
        hourly_df,
        SERIES_KEY,
        "period_start",
        carry=["period_end"],
        keep="previous.period_end < period_start",
    )
    return gaps_df.selectExpr(
        *SERIES_KEY,
        "previous.period_end AS gap_start",
        "period_start AS gap_end",
        f"{hours_between('previous.period_end', 'period_start')} AS missing_hours",
    )


def gap_interpolation(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate hourly flow across short gaps from the usable hours on either side."""
    allowed_intervals = ", ".join(
        f"INTERVAL {gap + 1} HOUR" for gap in range(1, max_gap_hours + 1)
    )
    gaps_df = neighbour_pairs(
        hourly_df.filter("flow_usable"),
        SERIES_KEY,
        "period_start",
        carry=["period_start", "flow"],
        keep=f"period_start - previous.period_start IN ({allowed_intervals})",
    )
    gap_hours = f"int({hours_between('previous.period_start', 'period_start')}) - 1"
    return (
        gaps_df.selectExpr("*", f"{gap_hours} AS gap_hours")
        .selectExpr("*", "explode(sequence(1, gap_hours)) AS step")
        .selectExpr(
            *SERIES_KEY,
            "previous.period_start + make_dt_interval(0, step) AS period_start",
            "previous.flow + double(flow - previous.flow) * step / (gap_hours + 1) AS flow_estimate",
            "gap_hours",
        )
    )


def calendar_coverage(hourly_df: DataFrame) -> DataFrame:
    """Compute coverage out of 24 hours for every date from a series' first through its last."""
    count_conditions = {
        "hours_delivered": "true",
        "flow_hours": "flow_usable",
        "speed_hours": "speed_usable",
    }
    # A bitmask with one bit per hour counts distinct hours using ordinary partial aggregation.
    distinct_hours = {
        name: f"bit_count(bit_or(shiftleft(int({condition}), measure_hour)))"
        for name, condition in count_conditions.items()
    }
    next_date = f"lead(delivered) OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY delivered)"
    return (
        hourly_df.withColumnRenamed("measure_date", "delivered")
        .groupBy(*SERIES_KEY, "delivered")
        .agg(*named(**distinct_hours))
        .selectExpr(
            "*", f"coalesce(datediff({next_date}, delivered) - 1, 0) AS days_missed"
        )
        .selectExpr("*", "explode(sequence(0, days_missed)) AS later")
        .selectExpr(
            *SERIES_KEY,
            "date_add(delivered, later) AS measure_date",
            *(f"IF(later = 0, {name}, 0) AS {name}" for name in count_conditions),
        )
        .selectExpr(
            "*",
            f"{percentage('flow_hours', '24')} AS flow_coverage_pct",
            f"{percentage('speed_hours', '24')} AS speed_coverage_pct",
        )
    )
