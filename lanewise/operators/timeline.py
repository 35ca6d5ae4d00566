"""Consecutive row pairs and contiguous intervals (gaps and islands) in time series.

No window spans a whole series. Each series is partitioned by month, and only the first and
last row or interval of each month are matched across month boundaries in a second pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lanewise.functions.clock import month_start
from lanewise.functions.expressions import key_hash, named

_MONTH_PARTITION_KEY = ("_hash", "_month")
# Rows at a month boundary share one group per series; the rest stay partitioned by month.
_STITCH_GROUP = "IF(_at_edge, NULL, _month) AS _stitch"


def _over_clause(partition_cols: Sequence[str], time_col: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {time_col})"


def _partition_by_month(
    df: DataFrame, series_cols: Sequence[str], time_col: str
) -> DataFrame:
    month_expr = month_start(f"date({time_col})")
    monthly_df = df.selectExpr(
        "*",
        f"{month_expr} AS _month",
        f"{key_hash([*series_cols, month_expr])} AS _hash",
    )
    window = _over_clause([*_MONTH_PARTITION_KEY, *series_cols], time_col)
    is_boundary = (
        f"lag({time_col}) {window} IS NULL OR lead({time_col}) {window} IS NULL"
    )
    return monthly_df.selectExpr("*", f"{is_boundary} AS _at_edge")


def neighbour_pairs(
    df: DataFrame,
    series_cols: Sequence[str],
    time_col: str,
    carry: Sequence[str],
    keep: str,
) -> DataFrame:
    """Add a ``previous`` struct with the ``carry`` columns of the preceding row in the series.

    Only pairs matching the ``keep`` predicate are returned. Times must be unique within a series.
    """

    def lag_expr(*partition_cols: str) -> str:
        return f"lag(struct({', '.join(carry)})) {_over_clause([*partition_cols, *series_cols], time_col)}"

    return (
        _partition_by_month(df, series_cols, time_col)
        .selectExpr(
            "*", f"{lag_expr(*_MONTH_PARTITION_KEY)} AS previous", _STITCH_GROUP
        )
        .filter(f"_at_edge OR {keep}")
        .selectExpr(
            *df.columns, f"coalesce(previous, {lag_expr('_stitch')}) AS previous"
        )
        .filter(keep)
    )


def merge_contiguous_intervals(
    df: DataFrame,
    series_cols: Sequence[str],
    start_col: str,
    end_col: str,
    folds: Mapping[str, str],
    same: Sequence[str] = (),
    keep: str = "true",
) -> DataFrame:
    """Merge consecutive rows that start where the previous one ends and match on the ``same`` columns.

    ``folds`` maps additional columns to an aggregate: ``sum``, ``min`` or ``max``. Only merged intervals
    matching the ``keep`` predicate are returned. Start times must be unique within a series.
    """
    agg_funcs = {start_col: "min", end_col: "max", **folds}
    agg_exprs = {name: f"{func}({name})" for name, func in agg_funcs.items()}

    def merge_intervals(
        intervals: DataFrame, partition_cols: Sequence[str], month_operator: str
    ) -> DataFrame:
        window = _over_clause([*partition_cols, *series_cols], start_col)
        merge_conditions = [
            f"lag({end_col}) {window} = {start_col}",
            f"lag(_month) {window} {month_operator} _month",
            *(f"lag({column}) {window} <=> {column}" for column in same),
        ]
        # Most intervals merge with nothing. Drop those that fail ``keep`` before aggregating to save memory.
        has_unique_start = f"lag({start_col}) {window} < {start_col} AND {start_col} < lead({start_col}) {window}"
        is_singleton = f"coalesce(_opens = 1 AND lead(_opens) {window} = 1 AND {has_unique_start}, false)"
        return (
            intervals.selectExpr(
                "*", f"IF({' AND '.join(merge_conditions)}, 0, 1) AS _opens"
            )
            .selectExpr(
                "*", f"sum(_opens) {window} AS _run", f"{is_singleton} AS _is_alone"
            )
            .filter(f"NOT _is_alone OR _at_edge OR {keep}")
            .groupBy(*partition_cols, *series_cols, "_run", *same)
            .agg(*named(**agg_exprs, _at_edge="max(_at_edge)"))
            .drop("_run")
        )

    monthly_intervals = merge_intervals(
        _partition_by_month(df, series_cols, start_col), _MONTH_PARTITION_KEY, "="
    )
    intervals = monthly_intervals.filter(f"_at_edge OR {keep}").selectExpr(
        "*", _STITCH_GROUP
    )
    return (
        merge_intervals(intervals, ["_stitch"], "<")
        .filter(keep)
        .select(*series_cols, *same, *agg_exprs)
    )
