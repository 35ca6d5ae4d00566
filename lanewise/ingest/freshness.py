"""Freshness monitoring for recurring exports."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.models.silver import loaded_batches
from lanewise.operators.quantiles import exact_quantiles
from lanewise.operators.sequence import previous_row, with_window_columns


def _hours_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start})) / 3.6e9"


def export_freshness(ledger: DataFrame) -> DataFrame:
    """Report the time since the last load and the typical load interval per export name.

    An export is ``overdue`` when the time since its last load exceeds its 95th percentile load interval.
    The ledger's latest update is used as the current time, so reruns are deterministic.
    """
    load_times = loaded_batches(ledger).select("export_name", "updated_at").distinct()
    loads = with_window_columns(
        load_times, ["export_name"], ["updated_at"], before=previous_row("updated_at")
    )
    interval_quantiles = exact_quantiles(
        loads.filter("before IS NOT NULL"),
        ["export_name"],
        _hours_between("before.updated_at", "updated_at"),
        {"median_pause_hours": 50, "p95_pause_hours": 95},
    )
    aggregations = named(
        n_loaded="count_if(status = 'loaded')",
        n_unfinished="count_if(status <> 'loaded')",
        last_loaded_at="max(IF(status = 'loaded', updated_at, NULL))",
    )
    return (
        ledger.groupBy("export_name")
        .agg(*aggregations)
        .withColumn("present", ledger.selectExpr("max(updated_at)").scalar())
        .selectExpr(
            "* EXCEPT (present)",
            f"{_hours_between('last_loaded_at', 'present')} AS silent_hours",
        )
        .join(interval_quantiles, "export_name", "left")
        .selectExpr("*", "(silent_hours > p95_pause_hours) IS TRUE AS overdue")
    )
