"""Gold models that supplement the daily metrics: extra fields, 15-minute periods and DST transitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions import clock, measures
from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio
from lanewise.functions.parsing import null_if_negative, utc_offset
from lanewise.models.fields import MEASUREMENT_KEY, SERIES_KEY, VERSION_ORDER
from lanewise.models.gold import exclude_files
from lanewise.models.silver import RECORD_ID
from lanewise.operators.ranking import latest

REFERENCE_FIELDS = ("reference_type", "reference_flow", "reference_speed")
SPREAD_FIELDS = ("speed_spread",)
PERIOD_TEXT_FIELDS = ("period_start_text", "period_end_text")


def reference_values(facts_df: DataFrame) -> DataFrame:
    """Compare facts with their export's reference flow and speed. Requires ``REFERENCE_FIELDS``."""
    measure_names = ("flow", "speed")
    return facts_df.filter("reference_type IS NOT NULL").selectExpr(
        "record_id",
        *MEASUREMENT_KEY,
        "reference_type",
        *(
            f"{null_if_negative(f'reference_{name}')} AS reference_{name}"
            for name in measure_names
        ),
        *(
            f"IF({name}_usable AND reference_{name} > 0, {ratio(name, f'reference_{name}')}, NULL)"
            f" AS {name}_ratio"
            for name in measure_names
        ),
    )


def daily_spread(hourly_df: DataFrame) -> DataFrame:
    """Compute daily dispersion of flow, and of speed within and between hours. Requires ``SPREAD_FIELDS``."""
    daily_key = [*SERIES_KEY, "measure_date"]
    daily_window = f"OVER (PARTITION BY {', '.join(daily_key)})"
    weight_expr = f"IF({measures.HAS_SPEED_WEIGHT} AND speed_spread >= 0, double(speed_obs), NULL)"
    # Use deviations from the daily mean; subtracting large squares would lose precision.
    mean_expr = ratio(
        f"sum(weight * speed) {daily_window}", f"sum(weight) {daily_window}"
    )
    variance_expr = ratio(
        "sum(weight * (pow(speed_spread, 2) + pow(speed - mean, 2)))", "sum(weight)"
    )
    return (
        hourly_df.selectExpr(
            "*", f"{weight_expr} AS weight", "IF(flow_usable, flow, NULL) AS good_flow"
        )
        .selectExpr("*", f"{mean_expr} AS mean")
        .groupBy(*daily_key)
        .agg(
            *named(
                flow_min="min(good_flow)",
                flow_max="max(good_flow)",
                flow_stddev="stddev_samp(good_flow) * int(min(good_flow) < max(good_flow))",
                n_spread_hours="count(weight)",
                speed_pooled_stddev=f"sqrt({variance_expr})",
            )
        )
    )


def quarter_hours(facts_df: DataFrame) -> DataFrame:
    """Keep 15-minute facts aligned to a quarter-hour boundary, and add their ``hour_start``."""
    hour_start_expr = (
        "CAST(measure_date AS timestamp_ntz) + make_dt_interval(0, measure_hour)"
    )
    return (
        facts_df.filter("period_end - period_start = INTERVAL 15 MINUTE")
        .withColumn("hour_start", F.expr(hour_start_expr))
        .filter(f"{clock.seconds_between('hour_start', 'period_start')} % 900 = 0")
    )


def quarter_hours_to_hourly(facts_df: DataFrame) -> DataFrame:
    """Roll up quarter hours to hours. Flow is a rate, so it is averaged, and requires all four quarters."""
    aggregations = named(
        n_quarters="count(*)",
        n_flow_quarters=measures.flow_count(),
        flow=f"IF({measures.flow_count()} = 4, {measures.flow_mean()}, NULL)",
        speed=measures.weighted_speed(),
    )
    return (
        quarter_hours(facts_df)
        .groupBy(*SERIES_KEY, "vehicle_category", "hour_start")
        .agg(*aggregations)
    )


def hourly_facts_utc(measurements_df: DataFrame) -> DataFrame:
    """Return the latest measurements keyed on UTC timestamps. Requires ``PERIOD_TEXT_FIELDS``.

    An explicit UTC offset takes precedence. Without one, a bound in the DST fall-back hour has
    two candidate times, and the pair with the shortest positive duration is chosen.
    """

    def build_utc_expr(bound: str, local_to_utc: Callable[[str], str]) -> str:
        offset_expr = (
            f"make_dt_interval(0, int({bound}_offset DIV 100), {bound}_offset % 100)"
        )
        return f"coalesce({bound} - {offset_expr}, {local_to_utc(bound)})"

    def resolve_bound(bound: str, use_later_expr: str) -> str:
        return clock.utc_to_instant(
            f"IF({use_later_expr}, {build_utc_expr(bound, clock.last_utc_time)}, first_{bound})"
        )

    # The second candidate is an hour later. Use it for the start only if the period exceeds
    # an hour, and for the end only if it turns a non-positive duration positive.
    utc_bounds = named(
        start_utc=resolve_bound("period_start", "length > INTERVAL 1 HOUR"),
        end_utc=resolve_bound(
            "period_end", "length <= INTERVAL 0 HOUR AND length > INTERVAL -1 HOUR"
        ),
    )
    utc_df = (
        exclude_files(measurements_df)
        .filter("period_start_text IS NOT NULL AND period_end_text IS NOT NULL")
        .selectExpr(
            "*",
            f"{utc_offset('period_start_text')} AS period_start_offset",
            f"{utc_offset('period_end_text')} AS period_end_offset",
        )
        .selectExpr(
            "*",
            f"{build_utc_expr('period_start', clock.first_utc_time)} AS first_period_start",
            f"{build_utc_expr('period_end', clock.first_utc_time)} AS first_period_end",
        )
        .selectExpr("*", "first_period_end - first_period_start AS length")
        .select("*", *utc_bounds)
    )
    key = ["site_id", "site_index", "start_utc", "end_utc", "lane", "vehicle_category"]
    return latest(utc_df, key, VERSION_ORDER).selectExpr(
        *key,
        f"{RECORD_ID} AS record_id",
        "flow",
        "speed",
        "quality_status",
        "unix_micros(end_utc) - unix_micros(start_utc) = 3600000000 AS is_full_hour",
    )
