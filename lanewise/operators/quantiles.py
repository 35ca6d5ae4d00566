"""Exact weighted quantiles, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.operators.sequence import group_sum, sum_before, with_window_columns


def exact_quantiles(
    df: DataFrame,
    group: Sequence[str],
    value_expr: str,
    percentiles: Mapping[str, int],
    weight: str = "1",
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight reaches each percentile.

    No interpolation is applied. Weights are first summed by value, and a cumulative sum over that
    histogram locates the quantiles. ``sums`` names additional expressions to sum per group.
    """
    sums = sums or {}
    histogram_df = df.groupBy(*group, F.expr(f"{value_expr} AS _value")).agg(
        *named(
            _weight=f"sum({weight})",
            **{name: f"sum({expr})" for name, expr in sums.items()},
        )
    )
    cumulative_df = with_window_columns(
        histogram_df,
        group,
        ["_value"],
        below=sum_before("_weight"),
        whole=group_sum("_weight"),
    )
    cumulative_weight = "CAST(below + _weight AS decimal(32,6))"
    total_weight = "CAST(whole AS decimal(32,6))"
    quantile_exprs = {
        name: f"min(IF({cumulative_weight} * 100 >= {total_weight} * {percentile}, _value, NULL))"
        for name, percentile in percentiles.items()
    }
    return cumulative_df.groupBy(*group).agg(
        *named(**{name: f"sum({name})" for name in sums}, **quantile_exprs)
    )
