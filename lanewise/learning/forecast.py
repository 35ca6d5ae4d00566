"""Hourly flow forecasts based on each series' weekly seasonality."""

from pyspark.sql import DataFrame

from lanewise.analytics.peers import PEER_WINDOW, SAME_HOUR_WINDOW, with_peer_keys
from lanewise.functions.expressions import named
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.joins import materialize_lookup, join_null_safe
from lanewise.operators.lineage import materialize

_MIN_WEEKS = 4


def flow_forecast(
    hourly_totals: DataFrame, horizon_hours: int = 48, min_training_hours: int = 168
) -> DataFrame:
    """Hold out the last ``horizon_hours`` of each series and forecast them from earlier data only.

    The forecast is the median for the same hour of the week if there are enough weeks, otherwise
    for the same hour and day type. Medians are robust to spikes and stuck sensor readings.
    If neither is available, it falls back to the mean for that hour, then to the series mean.
    """
    flows = materialize(
        hourly_totals.filter("flow_usable").select(*SERIES_KEY, "period_start", "flow")
    )
    latest_periods = flows.groupBy(*SERIES_KEY).agg(
        *named(last_start="max(period_start)")
    )
    is_holdout = f"period_start > last_start - INTERVAL {horizon_hours} HOUR"
    masked_flows = join_null_safe(
        flows, materialize_lookup(latest_periods), SERIES_KEY
    ).selectExpr(
        "*",
        f"IF({is_holdout}, NULL, double(flow)) AS known",
        "date(period_start) AS measure_date",
        "hour(period_start) AS measure_hour",
        "weekday(date(period_start)) AS weekday",
    )
    training_stats = (
        masked_flows.groupBy(*SERIES_KEY)
        .agg(*named(n_known="count(known)", series_mean="avg(known)"))
        .filter(f"n_known >= {min_training_hours}")
    )
    # Apply the windows from finest to coarsest so that all three share one shuffle and one sort.
    weekly_window = f"OVER ({PEER_WINDOW}, weekday)"
    weekly_median = f"IF(count(known) {weekly_window} >= {_MIN_WEEKS}, median(known) {weekly_window}, NULL)"
    baselines = (
        with_peer_keys(masked_flows)
        .repartition("hour_hash")
        .selectExpr("*", f"{weekly_median} AS by_week")
        .selectExpr("*", f"median(known) OVER ({PEER_WINDOW}) AS by_kind")
        .selectExpr("*", f"avg(known) OVER ({SAME_HOUR_WINDOW}) AS by_hour")
    )
    return join_null_safe(
        baselines.filter("known IS NULL"),
        materialize_lookup(training_stats),
        SERIES_KEY,
    ).selectExpr(
        *SERIES_KEY,
        "period_start",
        "flow AS actual_flow",
        "coalesce(by_week, by_kind, by_hour, series_mean) AS predicted_flow",
    )
