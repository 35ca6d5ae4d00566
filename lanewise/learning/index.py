"""A network traffic index that is robust to site additions, removals and outages."""

import json
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.lineage import checkpoint, checkpoint_with_metrics

_CELLS_PER_TASK = 500_000


def traffic_index(
    daily_totals: DataFrame, iterations: int = 20, min_flow_hours: int = 20
) -> DataFrame:
    """Fit daily mean flow as series level times date factor, and return the factors scaled to average 100.

    Levels and factors are updated alternately, in one Spark pass per iteration. Series levels
    stay on the executors; each pass collects only one value per date to the driver.
    """
    observations = checkpoint(
        daily_totals.filter("measure_date IS NOT NULL AND site_id IS NOT NULL")
        .filter(f"n_flow_hours >= {min_flow_hours} AND flow_mean > 0")
        .select(*SERIES_KEY, "measure_date", "flow_mean")
    )
    date_stats = (
        observations.groupBy("measure_date")
        .agg(*named(n_series="count(*)", flow="sum(flow_mean)"))
        .toArrow()
    )
    calendar = daily_totals.sparkSession.createDataFrame(
        date_stats.append_column("slot", pa.array(range(len(date_stats)), pa.int32()))
    )
    # The calendar has only one row per date, so it is safe to broadcast.
    cohorts = _build_cohorts(
        observations.join(
            F.broadcast(calendar.select("measure_date", "slot")), "measure_date"
        )
    )
    flows, factors = date_stats["flow"].to_pylist(), [1.0] * len(date_stats)
    for _ in range(iterations if flows else 0):
        level_sums = _sum_levels_by_date(cohorts, factors)
        factors = [flow / level_sums[slot] for slot, flow in enumerate(flows)]
    factor_sum = sum(factors)
    index_array = _array_literal(
        [100 * factor * len(factors) / factor_sum for factor in factors]
    )
    return calendar.selectExpr(
        "measure_date", "n_series", f"{index_array}[slot] AS traffic_index"
    )


def _build_cohorts(observations: DataFrame) -> DataFrame:
    """Aggregate series observed on the same dates into cohorts, since only their summed level is needed."""
    cohorts, metrics = checkpoint_with_metrics(
        observations.groupBy(*SERIES_KEY)
        .agg(*named(slots="sort_array(collect_list(slot))", flow="sum(flow_mean)"))
        .groupBy("slots")
        .agg(*named(flow="sum(flow)")),
        n_cells="coalesce(sum(size(slots)), 1)",
    )
    return cohorts.coalesce(math.ceil(metrics["n_cells"] / _CELLS_PER_TASK))


def _sum_levels_by_date(cohorts: DataFrame, factors: list[float]) -> dict[int, float]:
    exposure = f"aggregate(slots, 0D, (total, slot) -> total + {_array_literal(factors)}[slot])"
    return dict(
        cohorts.selectExpr("slots", f"flow / {exposure} AS level")
        .selectExpr("explode(slots) AS slot", "level")
        .groupBy("slot")
        .sum("level")
        .collect()
    )


def _array_literal(values: list[float]) -> str:
    return f"from_json('{json.dumps(values)}', 'array<double>')"
