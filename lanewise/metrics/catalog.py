"""Metric definitions for each gold table. Ratios are ratios of sums, never means of ratios."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from lanewise.functions.clock import calendar_parts, month_start
from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio, sum_of_sums
from lanewise.models.fields import MEASUREMENT_KEY, SERIES_KEY

CALENDAR = {
    **calendar_parts("measure_date"),
    "month_start": month_start("measure_date"),
}


class InvalidRequest(ValueError):
    """Raised when a request is not supported by the table or would give misleading results."""


@dataclass(frozen=True)
class MetricSet:
    """A table's metrics, dimension columns and required group-by columns."""

    metrics: Mapping[str, str]
    columns: Sequence[str]
    required: Sequence[str] = ()

    @property
    def dimensions(self) -> list[str]:
        """All available dimensions, including the calendar dimensions."""
        return ["measure_date", *CALENDAR, *self.columns]

    def aggregates(self, metrics: Sequence[str]) -> list[Column]:
        """Return the requested metrics as columns for ``agg``."""
        validate_names("metrics", metrics, self.metrics)
        return named(**{name: self.metrics[name] for name in metrics})

    def check_grain(self, dimensions: Sequence[str]) -> None:
        """Raise ``InvalidRequest`` if a dimension is unknown or a required dimension is missing."""
        validate_names("dimensions", dimensions, self.dimensions)
        if missing := [name for name in self.required if name not in dimensions]:
            raise InvalidRequest(
                f"Group by {missing}: their values overlap and cannot be added up."
            )


def validate_names(
    kind: str, requested: Sequence[str], available: Sequence[str] | Mapping
) -> None:
    """Raise ``InvalidRequest`` if any requested name is not in ``available``."""
    if unknown := [name for name in requested if name not in available]:
        raise InvalidRequest(
            f"Unknown {kind} {unknown}; choose from {list(available)}."
        )


def _sums(*columns: str) -> dict[str, str]:
    return {column: f"sum({column})" for column in columns}


_SPEED_METRICS = {
    "speed_numerator": "sum(speed_numerator)",
    "speed_weight": sum_of_sums("speed_weight"),
    "weighted_speed": ratio("sum(speed_numerator)", "sum(speed_weight)"),
}

METRIC_SETS = {
    "hourly_facts": MetricSet(
        # The table has one row per measurement key, so the row count equals the distinct key count.
        {"n_hourly_records": "count(*)"},
        [
            *MEASUREMENT_KEY,
            "measure_hour",
            "duration_minutes",
            "is_full_hour",
            "is_total",
            "quality_status",
            "flow_usable",
            "speed_usable",
            "flow_error",
            "speed_error",
            "exclusion",
            "batch_id",
            "object_key",
            "file_name",
        ],
    ),
    "daily_total": MetricSet(
        {
            "total_flow": sum_of_sums("flow_sum"),
            **_SPEED_METRICS,
            **_sums("n_flow_hours", "n_speed_hours", "n_full_hours"),
            "flow_coverage": ratio("100 * sum(n_flow_hours)", "sum(n_full_hours)"),
            "speed_coverage": ratio("100 * sum(n_speed_hours)", "sum(n_full_hours)"),
        },
        SERIES_KEY,
    ),
    "daily_category": MetricSet(
        {"category_flow": sum_of_sums("flow_sum"), **_SPEED_METRICS},
        [*SERIES_KEY, "vehicle_category"],
        required=["vehicle_category"],
    ),
    "daily_quality": MetricSet(_sums("n_delivered", "n_data_error", "n_excluded"), []),
}


def get_metric_set(table: str) -> MetricSet:
    """Look up the metric set of a gold table by table name."""
    validate_names("tables", [table], METRIC_SETS)
    return METRIC_SETS[table]
