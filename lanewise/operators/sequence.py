"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task. Here a skewed group is range-partitioned on its
sort order instead. Each range is windowed independently and then merged with one-row
summaries of the other ranges, which gives exactly the same result as a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewise.functions.expressions import key_hash
from lanewise.operators.joins import broadcast_if_small, join_null_safe
from lanewise.operators.lineage import checkpoint, checkpoint_with_metrics, materialize
from lanewise.session import task_count

SKEW_THRESHOLD_SETTING = "spark.lanewise.crowdedGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 500_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated per range partition and then merged.

    ``over`` evaluates it over a window, ``summary`` aggregates a range to the single value that
    other ranges need, and ``merge`` combines the local result with the cross-range result.
    """

    value: str
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value_expr: str) -> WindowFunction:
    """Sum over the preceding rows; zero for the first row."""
    return WindowFunction(
        value_expr,
        over=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding_frame(window)), F.lit(0)
        ),
        summary=F.sum,
        merge=lambda local, cross_range: local + cross_range,
    )


def min_before(value_expr: str) -> WindowFunction:
    """Take the minimum over the preceding rows."""
    return WindowFunction(
        value_expr,
        over=lambda column, window: F.min(column).over(_preceding_frame(window)),
        summary=F.min,
        merge=F.least,
    )


def group_sum(value_expr: str) -> WindowFunction:
    """Sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowFunction(
        value_expr,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*unbounded_frame)
        ),
        summary=F.sum,
        merge=lambda local, cross_range: cross_range,
    )


def previous_row(*columns: str) -> WindowFunction:
    """Get ``columns`` from the previous row (lag) as a struct; null for the first row."""
    return WindowFunction(
        f"struct({', '.join(columns)})",
        over=lambda column, window: F.lag(column).over(window),
        summary=lambda column: F.max_by(column, "_place"),
        merge=F.coalesce,
    )


def next_row(*columns: str) -> WindowFunction:
    """Get ``columns`` from the next row (lead) as a struct; null for the last row."""
    return WindowFunction(
        f"struct({', '.join(columns)})",
        over=lambda column, window: F.lead(column).over(window),
        summary=lambda column: F.min_by(column, "_place"),
        merge=F.coalesce,
    )


def with_window_columns(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Add one column per window function. ``order_by`` must have no ties within a group."""
    df, metrics = checkpoint_with_metrics(df, n="count(*)")
    if metrics["n"] <= _get_skew_threshold(df):
        return _apply_single_window(df, group, order_by, window_funcs)
    return with_window_columns_no_checkpoint(df, group, order_by, **window_funcs)


def with_window_columns_no_checkpoint(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Like ``with_window_columns``, for inputs that are cheap to rescan and need no checkpoint."""
    hashed_df = df.withColumn("_group", F.expr(key_hash(group)))
    skewed_keys_df = materialize(
        hashed_df.groupBy("_group")
        .count()
        .filter(f"count > {_get_skew_threshold(df)}")
        .drop("count")
    )
    if skewed_keys_df.isEmpty():
        return _apply_single_window(df, group, order_by, window_funcs)
    skewed_keys_df = broadcast_if_small(skewed_keys_df)
    non_skewed_df, skewed_df = (
        hashed_df.join(skewed_keys_df, "_group", how).drop("_group")
        for how in ("left_anti", "left_semi")
    )
    return _apply_single_window(
        non_skewed_df, group, order_by, window_funcs
    ).unionByName(
        with_window_columns_by_range(skewed_df, group, order_by, **window_funcs)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number as ``position``, without a single-partition sort."""
    single_group_df = df.withColumn("_all", F.lit(0))
    numbered_df = with_window_columns_by_range(
        single_group_df, ["_all"], order_by, position=sum_before("1")
    )
    return numbered_df.withColumn("position", F.expr("position + 1")).drop("_all")


def _get_skew_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )


def _apply_single_window(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumns(
        {
            name: func.over(F.expr(func.value), window)
            for name, func in window_funcs.items()
        }
    )


def with_window_columns_by_range(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **window_funcs: WindowFunction,
) -> DataFrame:
    """Like ``with_window_columns``, for groups expected to be large: all are range-partitioned."""
    # Range boundaries are sampled, so checkpoint to give both downstream steps the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(task_count(df.sparkSession), *group, *order_by)
        .sortWithinPartitions(*group, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    range_key = [*group, "_range"]
    cross_range_window = Window.partitionBy(*group).orderBy("_range")
    cross_range_df = (
        partitioned_df.groupBy(*range_key)
        .agg(
            *(
                func.summary(F.expr(func.value)).alias(name)
                for name, func in window_funcs.items()
            )
        )
        .select(
            *range_key,
            *(
                func.over(F.col(name), cross_range_window).alias(f"_far_{name}")
                for name, func in window_funcs.items()
            ),
        )
    )
    local_df = _apply_single_window(partitioned_df, range_key, ["_place"], window_funcs)
    merged_df = join_null_safe(
        local_df, broadcast_if_small(materialize(cross_range_df)), range_key
    ).withColumns(
        {
            name: func.merge(F.col(name), F.col(f"_far_{name}"))
            for name, func in window_funcs.items()
        }
    )
    return merged_df.select(*df.columns, *window_funcs)
