"""Speed imputation for hours in which only flow was measured."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.functions.measures import ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.operators.joins import join_null_safe
from lanewise.operators.lineage import checkpoint

# Record ids are hashes, so this holds out a deterministic, pseudo-random eighth of the rows.
HELD_OUT = "left(record_id, 1) IN ('0', '1')"

# Load is flow divided by the series' mean flow; values above this cap are sensor spikes.
_MAX_LOAD = 6
_BANDS_PER_LOAD = 4
# Pseudo-counts of zero-residual hours that shrink each correction towards zero.
_BAND_PRIOR_HOURS = 5
_LANE_PRIOR_HOURS = 0.5
# Gives a series with constant flow a zero slope instead of an undefined one.
_RIDGE_PENALTY = 1e-6


def speed_imputation(
    hourly_totals: DataFrame,
    min_training_hours: int = 48,
    holdout_condition: str = HELD_OUT,
) -> DataFrame:
    """Impute speed for rows with usable flow whose speed is unusable (``gap``) or held out (``test``).

    Three components are fitted in sequence on the remaining rows: a linear regression on the cube
    of the series' load, since speed stays stable until a road nears capacity; a residual
    correction per load band; and a residual correction from the site's other lanes in the same
    hour, which captures incidents and weather.
    """
    role = f"CASE WHEN NOT speed_usable THEN 'gap' WHEN {holdout_condition} THEN 'test' ELSE 'train' END"
    observations = checkpoint(
        hourly_totals.filter("flow_usable").selectExpr(
            *SERIES_KEY, "period_start", "flow", "speed", f"{role} AS role"
        )
    )
    mean_flows = observations.groupBy(*SERIES_KEY).agg(
        *named(mean_flow="avg(double(flow))")
    )
    load = f"least(coalesce({ratio('flow', 'mean_flow')}, 0), {_MAX_LOAD})"
    features = join_null_safe(observations, mean_flows, SERIES_KEY).selectExpr(
        "*",
        f"pow({load}, 3) AS pressure",
        f"int({load} * {_BANDS_PER_LOAD}) AS band",
        "IF(role = 'train', double(speed), NULL) AS known",
    )
    site_hour_window = "OVER (PARTITION BY period_start, site_id)"
    lane_correction = f"sum(known - usual) {site_hour_window} / (count(known) {site_hour_window} + {_LANE_PRIOR_HOURS})"
    return (
        join_null_safe(features, _fit_load_response(features), [*SERIES_KEY, "band"])
        .selectExpr(
            "*",
            "intercept + slope * least(pressure, max_pressure) + correction AS usual",
        )
        .selectExpr(
            "*",
            f"greatest(usual + coalesce({lane_correction}, 0), 0) AS estimated_speed",
        )
        .filter(f"role <> 'train' AND n_training >= {min_training_hours}")
        .selectExpr(
            *SERIES_KEY,
            "period_start",
            "role",
            "IF(role = 'test', speed, NULL) AS actual_speed",
            "estimated_speed",
        )
    )


def _fit_load_response(features: DataFrame) -> DataFrame:
    """Return each series' regression coefficients and extrapolation limit, with a correction per band.

    Rows are pre-aggregated by band, so each regression is fitted from only a few rows of sums.
    """
    series_window = f"OVER (PARTITION BY {', '.join(SERIES_KEY)})"

    def series_mean(band_total: str) -> str:
        return ratio(f"sum({band_total}) {series_window}", f"sum(n) {series_window}")

    band_stats = (
        features.selectExpr(
            *SERIES_KEY,
            "band",
            "known",
            "IF(known IS NULL, NULL, pressure) AS pressure",
        )
        .groupBy(*SERIES_KEY, "band")
        .agg(
            *named(
                n="count(known)",
                speeds="sum(known)",
                pressures="sum(pressure)",
                squares="sum(pressure * pressure)",
                products="sum(pressure * known)",
                highest="max(pressure)",
            )
        )
    )
    covariance = f"{series_mean('products')} - {series_mean('pressures')} * {series_mean('speeds')}"
    variance = f"{series_mean('squares')} - pow({series_mean('pressures')}, 2)"
    series_columns = named(
        slope=ratio(covariance, f"{variance} + {_RIDGE_PENALTY}"),
        n_training=f"sum(n) {series_window}",
        max_pressure=f"max(highest) {series_window}",
    )
    residual_sum = "speeds - slope * pressures - n * intercept"
    return (
        band_stats.select("*", *series_columns)
        .selectExpr("*", f"{series_mean('speeds - slope * pressures')} AS intercept")
        .selectExpr(
            *SERIES_KEY,
            "band",
            "n_training",
            "intercept",
            "slope",
            "max_pressure",
            f"coalesce({residual_sum}, 0) / (n + {_BAND_PRIOR_HOURS}) AS correction",
        )
    )
