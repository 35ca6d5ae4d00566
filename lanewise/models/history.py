"""Delivery latency, measurement change history and restatements of the daily aggregates."""

from pyspark.sql import DataFrame

from lanewise.functions.clock import hours_between, to_local_time
from lanewise.functions.expressions import named
from lanewise.models import gold
from lanewise.models.fields import MEASUREMENT_KEY, SERIES_KEY, VERSION_ORDER
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.ranking import latest
from lanewise.operators.sequence import (
    next_row,
    previous_row,
    sum_before,
    with_window_columns,
)

_READING_COLUMNS = ("flow", "speed", "quality_status")


def correction_history(measurements: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of each measurement, with validity intervals and change types."""
    versions_df = gold.exclude_files(measurements).select(
        "record_id", *MEASUREMENT_KEY, *VERSION_ORDER, *_READING_COLUMNS
    )
    windowed_df = with_window_columns(
        versions_df,
        MEASUREMENT_KEY,
        VERSION_ORDER,
        n_before=sum_before("1"),
        before=previous_row(*_READING_COLUMNS),
        after=next_row("batch_time"),
    )
    is_unchanged = " AND ".join(
        f"{column} <=> before.{column}" for column in _READING_COLUMNS
    )
    return windowed_df.selectExpr(
        "record_id",
        *MEASUREMENT_KEY,
        "n_before + 1 AS version",
        "batch_time AS valid_from",
        "after.batch_time AS valid_to",
        "after IS NULL AS is_current",
        *_READING_COLUMNS,
        f"IF(before IS NULL, 'first', IF({is_unchanged}, 'repeat', 'correction')) AS change",
        "CAST(flow - before.flow AS decimal(18,6)) AS flow_change",
    )


def kpi_restatement(measurements: DataFrame, baseline_condition: str) -> DataFrame:
    """Return the daily totals that changed since the snapshot selected by ``baseline_condition``.

    The baseline and current snapshots, tagged by ``is_old``, are deduplicated and aggregated in one pass.
    """
    snapshots_df = gold.exclude_files(measurements.filter(gold.IS_TOTAL)).selectExpr(
        "*",
        f"explode(IF({baseline_condition}, array(true, false), array(false))) AS is_old",
    )
    facts = gold.to_facts(
        latest(snapshots_df, [*MEASUREMENT_KEY, "is_old"], VERSION_ORDER), ["is_old"]
    )
    compared_metrics = ("n_delivered", "n_flow_hours", "flow_sum", "speed_weight")
    pivot_exprs = {
        f"{snapshot}_{metric}": f"max(IF({condition}, {metric}, NULL))"
        for snapshot, condition in (("old", "is_old"), ("new", "NOT is_old"))
        for metric in (*compared_metrics, "speed_weighted_mean")
    }
    is_unchanged = " AND ".join(
        f"old_{metric} <=> new_{metric}" for metric in compared_metrics
    )
    return (
        gold.daily_total(facts, also_by=["is_old"])
        .groupBy("measure_date", *SERIES_KEY)
        .agg(*named(**pivot_exprs))
        .filter(f"old_n_delivered IS NOT NULL AND NOT ({is_unchanged})")
        .selectExpr(
            "measure_date",
            *SERIES_KEY,
            "old_n_delivered",
            "new_n_delivered",
            "old_flow_sum",
            "new_flow_sum",
            "CAST(new_flow_sum - old_flow_sum AS decimal(28,6)) AS flow_change",
            "old_speed_weighted_mean AS old_speed",
            "new_speed_weighted_mean AS new_speed",
        )
    )


def delivery_latency(
    measurements: DataFrame, late_after_hours: float = 168, batch: str = "batch_id"
) -> DataFrame:
    """Compute daily delivery latency quantiles and counts of late and redelivered measurements.

    The measurements must include their batch's ``updated_at``. ``batch`` names the column that
    identifies a batch. A string column forces a sort aggregate over all measurements; use the
    numeric column from ``with_batch_number`` to avoid it.
    """
    arrivals_df = (
        gold.exclude_files(measurements)
        .filter("period_start IS NOT NULL AND period_end IS NOT NULL")
        .groupBy("period_start", "period_end", *SERIES_KEY, "vehicle_category")
        .agg(
            *named(
                arrived="min(updated_at)", is_redelivered=f"min({batch}) < max({batch})"
            )
        )
        .selectExpr(
            "CAST(period_start AS date) AS measure_date",
            f"{hours_between('period_end', to_local_time('arrived'))} AS delay",
            "is_redelivered",
        )
    )
    return exact_quantiles(
        arrivals_df,
        ["measure_date"],
        "delay",
        {"median_hours": 50, "p95_hours": 95, "max_hours": 100},
        sums={
            "n_keys": "1",
            "n_late": f"int(delay > {late_after_hours})",
            "n_redelivered": "int(is_redelivered)",
        },
    )
