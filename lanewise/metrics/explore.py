"""Dashboard queries that aggregate metrics by dimension, with filtering, sorting and subtotals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions.expressions import literal, named
from lanewise.metrics.catalog import (
    CALENDAR,
    InvalidRequest,
    get_metric_set,
    validate_names,
)
from lanewise.operators.lineage import checkpoint
from lanewise.operators.sequence import with_global_row_number

DASHBOARD_ROWS = 5_000


def _with_calendar(df: DataFrame) -> DataFrame:
    missing_exprs = (
        f"{sql} AS {name}" for name, sql in CALENDAR.items() if name not in df.columns
    )
    return df.selectExpr("*", *missing_exprs)


def roll_up(
    df: DataFrame,
    table: str,
    dimensions: Sequence[str],
    metrics: Sequence[str] | None = None,
    filters: Sequence[Column | str] = (),
) -> DataFrame:
    """Filter and aggregate a gold ``table`` by the given dimensions, computing all metrics by default."""
    metric_set = get_metric_set(table)
    metric_set.check_grain(dimensions)
    agg_exprs = metric_set.aggregates(metrics or list(metric_set.metrics))
    filtered_df = _with_calendar(df)
    for condition in filters:
        filtered_df = filtered_df.filter(condition)
    return filtered_df.groupBy(*dimensions).agg(*agg_exprs)


def explore(
    df: DataFrame,
    table: str,
    metrics: Sequence[str],
    dimensions: Sequence[str] = (),
    filters: Sequence[Column | str] = (),
    sort: Sequence[str] = (),
    limit: int | None = DASHBOARD_ROWS,
) -> DataFrame:
    """Return the first ``limit`` rows of a ``roll_up`` (all if None), with row numbers in ``position``.

    ``sort`` lists result columns, prefixed with ``-`` for descending order. Nulls sort last, and
    the dimensions break ties, so the result is deterministic.
    """
    if limit is not None and limit < 1:
        raise InvalidRequest("The limit must be at least 1.")
    result_df = roll_up(df, table, dimensions, metrics, filters)
    sort_columns = [name.removeprefix("-") for name in sort]
    validate_names("sort columns", sort_columns, result_df.columns)
    sort_exprs = [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in [*sort, *(name for name in dimensions if name not in sort_columns)]
    ] or [F.lit(0)]
    if dimensions and (limit is None or limit > DASHBOARD_ROWS):
        numbered_df = with_global_row_number(checkpoint(result_df), sort_exprs).select(
            "position", *result_df.columns
        )
        return (
            numbered_df if limit is None else numbered_df.filter(f"position <= {limit}")
        )
    # Each task keeps only its top rows, so the unpartitioned window below sees at most ``limit`` rows.
    top_df = result_df.orderBy(*sort_exprs).limit(limit) if dimensions else result_df
    return top_df.select(
        F.row_number().over(Window.orderBy(*sort_exprs)).alias("position"), "*"
    )


def subtotals(
    df: DataFrame,
    table: str,
    levels: Mapping[str, Sequence[str]],
    metrics: Sequence[str],
    **extra_aggs: str,
) -> DataFrame:
    """Compute metrics and ``extra_aggs`` at several named grains in one pass, using grouping sets.

    Dimensions outside a row's grain are null; use ``level`` to distinguish them from nulls in the data.
    """
    metric_set = get_metric_set(table)
    for grain in levels.values():
        metric_set.check_grain(grain)
    dimensions = list(
        dict.fromkeys(name for grain in levels.values() for name in grain)
    )

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in grain
        )

    when_clauses = " ".join(
        f"WHEN {get_grouping_id(grain)} THEN {literal(name)}"
        for name, grain in levels.items()
    )
    return (
        _with_calendar(df)
        .groupingSets([list(grain) for grain in levels.values()], *dimensions)
        .agg(
            *metric_set.aggregates(metrics),
            *named(level=f"CASE grouping_id() {when_clauses} END", **extra_aggs),
        )
        .select("level", *dimensions, *metrics, *extra_aggs)
    )
