"""Gold models: the latest version of each measurement and the daily aggregates derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.functions import measures
from lanewise.functions.clock import calendar_parts, minutes_between
from lanewise.functions.expressions import named, is_in
from lanewise.functions.measures import percentage
from lanewise.functions.parsing import null_if_negative
from lanewise.models.fields import (
    MEASUREMENT_KEY,
    SERIES_KEY,
    TEST_FILES,
    TOTAL_CATEGORY,
    VERSION_ORDER,
)
from lanewise.models.silver import RECORD_ID
from lanewise.operators.lineage import materialize
from lanewise.operators.ranking import latest, latest_of_stored

IS_TOTAL = f"(vehicle_category <=> '{TOTAL_CATEGORY}')"

_IS_FULL_HOUR = "is_full_hour"
_KEY_AS_STRINGS = ", ".join(f"CAST({column} AS string)" for column in MEASUREMENT_KEY)

# These hashes don't compress, so they are best derived after a shuffle.
FACT_IDS = {
    "natural_key": f"md5(to_json(array({_KEY_AS_STRINGS})))",
    "record_id": RECORD_ID,
}


def exclude_files(
    measurements: DataFrame, file_names: Sequence[str] = TEST_FILES
) -> DataFrame:
    """Filter out measurements whose source file is in ``file_names``."""
    return measurements.filter(f"NOT {is_in('file_name', file_names)}")


def hourly_facts(
    measurements: DataFrame,
    excluded_files: Sequence[str] = TEST_FILES,
    keep: Sequence[str] = (),
    is_stored: bool = False,
) -> DataFrame:
    """Deduplicate measurements to their latest version, even if an older version has better quality.

    Set ``is_stored`` if the measurements are cheap to rescan; only duplicate keys are then sorted.
    """
    deduplicate = latest_of_stored if is_stored else latest
    latest_df = deduplicate(
        exclude_files(measurements, excluded_files), MEASUREMENT_KEY, VERSION_ORDER
    )
    return to_facts(latest_df, keep)


def to_facts(measurements: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project measurements to the fact table schema.

    Columns derived from the key and version are computed here, after deduplication. This keeps
    them out of the shuffle and lets filters on the key be pushed down below the ranking.
    """
    return measurements.selectExpr(
        *(f"{sql} AS {name}" for name, sql in FACT_IDS.items()),
        "batch_id",
        "source_row_number",
        "object_key",
        "file_name",
        "batch_time",
        "site_id",
        "site_index",
        "period_start",
        "period_end",
        "CAST(period_start AS date) AS measure_date",
        "CAST(hour(period_start) AS smallint) AS measure_hour",
        f"{minutes_between('period_start', 'period_end')} AS duration_minutes",
        "period_end - period_start = INTERVAL 1 HOUR AS is_full_hour",
        "lane",
        "vehicle_category",
        f"{IS_TOTAL} AS is_total",
        "flow",
        "speed",
        "weighted_speed",
        "flow_obs",
        "speed_obs",
        "flow_minutes",
        "speed_minutes",
        "flow_usable",
        "speed_usable",
        "quality_status",
        "flow_error",
        "speed_error",
        "exclusion",
        "deviation",
        *keep,
    )


def with_ids(facts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, recomputing any ``FACT_IDS`` among them from the key and version."""
    return facts.selectExpr(
        *(f"{FACT_IDS.get(name, f'`{name}`')} AS `{name}`" for name in columns)
    )


def total_hours(facts: DataFrame) -> DataFrame:
    """Filter to full-hour total traffic with a non-null site: at most one row per series and period start."""
    return facts.filter("is_total AND is_full_hour AND site_id IS NOT NULL")


def traffic_hours(facts: DataFrame, corridor_hours: DataFrame) -> DataFrame:
    """Union ``total_hours`` with corridor hours, preferring the fact row for each series and period start."""
    corridor_df = corridor_hours.selectExpr(
        *SERIES_KEY,
        "period_start",
        *(
            f"CAST({null_if_negative(name)} AS decimal(18,6)) AS {name}"
            for name in ("flow", "speed")
        ),
        "false AS is_fact",
    )
    totals_df = total_hours(facts).selectExpr(
        *SERIES_KEY,
        "period_start",
        *(f"IF({name}_usable, {name}, NULL) AS {name}" for name in ("flow", "speed")),
        "true AS is_fact",
    )
    return latest_of_stored(
        corridor_df.union(materialize(totals_df)),
        [*SERIES_KEY, "period_start"],
        ["is_fact"],
    ).selectExpr(
        "*",
        "period_start + INTERVAL 1 HOUR AS period_end",
        "CAST(period_start AS date) AS measure_date",
        "CAST(hour(period_start) AS smallint) AS measure_hour",
        "flow IS NOT NULL AS flow_usable",
        "speed IS NOT NULL AS speed_usable",
    )


def _status_counts(*statuses: str) -> dict[str, str]:
    return {
        f"n_{status}": f"count_if(quality_status = '{status}')" for status in statuses
    }


def _traffic_aggregates() -> dict[str, str]:
    return {
        "flow_sum": measures.flow_sum(_IS_FULL_HOUR),
        "flow_mean": measures.flow_mean(_IS_FULL_HOUR),
        "speed_mean": measures.speed_mean(_IS_FULL_HOUR),
        "speed_numerator": measures.speed_numerator(_IS_FULL_HOUR),
        "speed_weight": measures.speed_weight(_IS_FULL_HOUR),
    }


def _coverage_aggregates(condition: str) -> dict[str, str]:
    """Build aggregates for the usable percentage of delivered rows; undelivered hours are not counted."""
    return {
        "flow_coverage_pct": percentage(
            measures.flow_count(condition), f"count_if({condition})"
        ),
        "speed_coverage_pct": percentage(
            measures.speed_count(condition), f"count_if({condition})"
        ),
    }


def _aggregate_daily(
    facts: DataFrame, group: Sequence[str], agg_exprs: dict[str, str]
) -> DataFrame:
    daily_df = facts.groupBy("measure_date", *group).agg(*named(**agg_exprs))
    calendar_exprs = (
        f"{sql} AS {name}" for name, sql in calendar_parts("measure_date").items()
    )
    return daily_df.selectExpr("measure_date", *calendar_exprs, *group, *agg_exprs)


def daily_total(
    facts: DataFrame, also_by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate flow, speed and coverage of total traffic per day and series, from full hours only.

    ``also_by`` adds grouping columns and ``extra_aggs`` adds aggregates.
    """
    agg_exprs = {
        "n_delivered": "count(*)",
        "n_full_hours": f"count_if({_IS_FULL_HOUR})",
        "n_flow_hours": measures.flow_count(_IS_FULL_HOUR),
        "n_speed_hours": measures.speed_count(_IS_FULL_HOUR),
        **_traffic_aggregates(),
        "speed_weighted_mean": measures.weighted_speed(_IS_FULL_HOUR),
        **_coverage_aggregates(_IS_FULL_HOUR),
        **_status_counts("data_error", "excluded"),
        **extra_aggs,
    }
    return _aggregate_daily(
        facts.filter("is_total"), [*SERIES_KEY, *also_by], agg_exprs
    )


def daily_category(facts: DataFrame) -> DataFrame:
    """Aggregate traffic per day, series and vehicle category. Categories overlap and must not be summed."""
    agg_exprs = {
        "n_delivered": "count(*)",
        "n_flow_hours": measures.flow_count(_IS_FULL_HOUR),
        **_traffic_aggregates(),
        **_coverage_aggregates(_IS_FULL_HOUR),
    }
    category_df = facts.filter("NOT is_total AND vehicle_category IS NOT NULL")
    return _aggregate_daily(category_df, [*SERIES_KEY, "vehicle_category"], agg_exprs)


def daily_quality(facts: DataFrame) -> DataFrame:
    """Aggregate network-wide daily quality and coverage of total traffic, for periods of any length."""
    agg_exprs = named(
        n_delivered="count(*)",
        n_full_hours=f"count_if({_IS_FULL_HOUR})",
        n_flow_usable=measures.flow_count(),
        n_speed_usable=measures.speed_count(),
        **_status_counts("no_measurement", "partial", "data_error", "excluded"),
        **_coverage_aggregates("true"),
    )
    return facts.filter("is_total").groupBy("measure_date").agg(*agg_exprs)
