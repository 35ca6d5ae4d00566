"""Speed-flow curve fitting."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.joins import join_null_safe
from lanewise.operators.lineage import checkpoint

_NEGLIGIBLE_RMSE = 0.001

_FLOW_STATS = {
    "n_hours": "count(*)",
    "min_flow": "min(flow)",
    "mean_flow": "avg(double(flow))",
    "max_flow": "max(flow)",
    "spread": "stddev_pop(flow)",
    "skew": "skewness(flow)",
}


def speed_flow_curve(
    hourly_totals: DataFrame, min_hours: int = 48, min_distinct_flows: int = 10
) -> DataFrame:
    """Fit a least-squares quadratic per series and predict speed at its minimum, mean and maximum flow.

    The first pass derives orthogonal linear (``line``) and quadratic (``bend``) terms from the
    series' flows, and the second regresses speed on them. Using raw powers of flow would be
    numerically unstable.
    """
    observations = checkpoint(
        hourly_totals.filter("flow_usable AND speed_usable").select(
            *SERIES_KEY, "flow", "speed"
        )
    )
    flow_stats = (
        observations.groupBy(*SERIES_KEY)
        .agg(*named(**_FLOW_STATS, n_flows="count(DISTINCT flow)"))
        .filter(f"n_hours >= {min_hours} AND n_flows >= {min_distinct_flows}")
    )
    moments = named(
        mean_speed="avg(double(speed))",
        mean_line="avg(line)",
        mean_bend="avg(bend)",
        var_speed="var_pop(speed)",
        var_line="var_pop(line)",
        var_bend="var_pop(bend)",
        line_bend="covar_pop(line, bend)",
        line_speed="covar_pop(line, speed)",
        bend_speed="covar_pop(bend, speed)",
    )
    determinant = "var_line * var_bend - line_bend * line_bend"
    coefficients = named(
        slope=ratio("line_speed * var_bend - bend_speed * line_bend", determinant),
        curvature=ratio("bend_speed * var_line - line_speed * line_bend", determinant),
    )
    rmse = "sqrt(greatest(var_speed - slope * line_speed - curvature * bend_speed, 0))"
    return (
        join_null_safe(observations, flow_stats, SERIES_KEY)
        .select("*", *named(line=_linear_term("flow"), bend=_quadratic_term("flow")))
        .groupBy(*SERIES_KEY, *_FLOW_STATS)
        .agg(*moments)
        .select("*", *coefficients)
        .selectExpr(
            *SERIES_KEY,
            "n_hours",
            "max_flow",
            *(
                f"{_predicted_speed(flow)} AS speed_at_{flow}"
                for flow in ("min_flow", "mean_flow", "max_flow")
            ),
            f"IF({rmse} < {_NEGLIGIBLE_RMSE}, 0, {rmse}) AS rmse",
        )
    )


def _linear_term(flow: str) -> str:
    return ratio(f"{flow} - mean_flow", "spread")


def _quadratic_term(flow: str) -> str:
    return f"({_linear_term(flow)} * ({_linear_term(flow)} - skew) - 1)"


def _predicted_speed(flow: str) -> str:
    return f"mean_speed + slope * ({_linear_term(flow)} - mean_line) + curvature * ({_quadratic_term(flow)} - mean_bend)"
