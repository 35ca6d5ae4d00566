"""Detect persistent shifts in a sensor's flow that surrounding traffic does not explain."""

import math

from pyspark.sql import DataFrame

from lanewise.analytics.peers import PEER_WINDOW, with_peer_keys
from lanewise.functions.expressions import key_hash, named
from lanewise.functions.measures import ratio
from lanewise.models.fields import SERIES_KEY
from lanewise.models.sites import with_site_version_as_of
from lanewise.operators.joins import join_null_safe
from lanewise.operators.lineage import checkpoint

# Assume at least 1% day-to-day noise, so that a perfect fit has a finite score.
_MIN_VARIANCE = 1e-4
# Days that deviate this much from the rolling median are outliers, such as holidays or incidents.
_OUTLIER_DAY_THRESHOLD = math.log(1.25)


def sensor_level_shifts(
    hourly_df: DataFrame,
    register_df: DataFrame,
    min_change: float = 0.15,
    min_days: int = 4,
    min_score: float = 6,
    min_hours_per_day: int = 6,
) -> DataFrame:
    """Assign each series a ``verdict``: zero, jump, drift, traffic, steady or insufficient_data.

    The daily level is flow relative to the series' own baseline. The best single-step model, with
    at least ``min_days`` on each side, is compared with a linear trend. The better fit is
    significant if it changes the level by at least ``min_change`` with a t-statistic of at least
    ``min_score``. A ``jump`` or ``drift`` relative to the road's level suggests miscalibration.
    A shift relative only to the network means the whole road changed, and is classified as
    ``traffic``. A series that counted no vehicles on its last ``min_days`` days is ``zero``.
    Fitting runs twice: the second pass excludes sites with a suspect series from the road and
    network levels. Outlier runs shorter than ``min_days`` days, such as holidays, count towards
    the residual variance but do not bias the fit.

    ``level_ratio`` is the new level divided by the old. ``n_road_sites`` and ``n_network_sites``
    are the average number of other sites in each comparison. ``register_changed`` flags a jump on
    the day that the equipment or lane count changed.
    """
    daily_df = checkpoint(_compute_daily_levels(hourly_df, min_hours_per_day))
    levels_df = daily_df.filter("own IS NOT NULL")
    shift_condition = f"{{0}}.score >= {min_score} AND abs({{0}}.change) >= {math.log1p(min_change)}".format
    initial_fits_df = _select_best_fits(
        levels_df.selectExpr("*", "false AS suspect"), register_df, min_days
    )
    suspect_sites_df = checkpoint(
        initial_fits_df.filter(shift_condition("road"))
        .selectExpr("site_id", "true AS suspect")
        .distinct()
    )
    final_fits_df = _select_best_fits(
        levels_df.join(suspect_sites_df, "site_id", "left"), register_df, min_days
    )
    verdict = f"""
        CASE WHEN size(dead_days) >= {min_days} THEN 'zero'
             WHEN road IS NULL THEN 'insufficient_data'
             WHEN {shift_condition("road")} THEN road.kind
             WHEN {shift_condition("network")} THEN 'traffic'
             ELSE 'steady' END
    """
    return (
        join_null_safe(_spans(daily_df), final_fits_df, SERIES_KEY, "left")
        .selectExpr(
            "*",
            f"{verdict} AS verdict",
            "IF(verdict = 'traffic', network, road) AS fit",
        )
        .selectExpr(
            *SERIES_KEY,
            "first_date",
            "last_date",
            "n_days",
            "verdict",
            "CASE verdict WHEN 'zero' THEN array_min(dead_days) WHEN 'steady' THEN NULL ELSE fit.since END"
            " AS shift_date",
            "IF(verdict = 'zero', 0, exp(fit.change)) AS level_ratio",
            "IF(verdict = 'zero', NULL, fit.score) AS score",
            "road.n_sites AS n_road_sites",
            "network.n_sites AS n_network_sites",
            "verdict = 'jump' AND fit.refitted AS register_changed",
        )
    )


def build_carriageway_register(positions_df: DataFrame) -> DataFrame:
    """Convert site positions to a register for ``sensor_level_shifts``, treating carriageways as roads."""
    return positions_df.selectExpr(
        "site_id",
        "position_version AS site_version",
        "valid_from",
        "carriageway_id AS road_number",
        "string(NULL) AS equipment",
        "int(NULL) AS lane_count",
    )


def _compute_daily_levels(hourly_df: DataFrame, min_hours: int) -> DataFrame:
    """Compute the log level (``own``) per series and date, and flag whether vehicles were counted.

    The daily level is the median over its hours, making it robust to spikes and stuck readings.
    """
    log_flow = "IF(flow_usable AND flow > 0, ln(flow), NULL)"
    # Series size is bounded by the date range, so one shuffle serves the baseline and the daily aggregation.
    return (
        with_peer_keys(hourly_df.repartition(*SERIES_KEY))
        .selectExpr(
            "*", f"{log_flow} - avg({log_flow}) OVER ({PEER_WINDOW}) AS above_habit"
        )
        .groupBy(
            *named(day_hash=key_hash([*SERIES_KEY, "measure_date"])),
            *SERIES_KEY,
            "measure_date",
        )
        .agg(
            *named(
                own=f"IF(count(above_habit) >= {min_hours}, {_median('above_habit')}, NULL)",
                is_alive="count(above_habit) > 0",
                is_dead=f"count(above_habit) = 0 AND count_if(flow_usable) >= {min_hours}",
            )
        )
        .drop("day_hash")
    )


def _middle_value(value: str, over_clause: str = "", upper: bool = False) -> str:
    """Return SQL for the lower or ``upper`` median of a small group or window frame."""
    return f"get(sort_array(collect_list({value}) {over_clause}), int((count({value}) {over_clause} - {int(not upper)}) DIV 2))"


def _median(value: str) -> str:
    """Return SQL for the median of a small group. Spark's built-in has high per-group overhead."""
    return (
        f"(0.5D * {_middle_value(value)} + 0.5D * {_middle_value(value, upper=True)})"
    )


def _spans(daily_df: DataFrame) -> DataFrame:
    """Return each series' date range and its trailing zero-flow dates (``dead_days``)."""
    date_ranges_df = daily_df.groupBy(*SERIES_KEY).agg(
        *named(
            first_date="min(measure_date)",
            last_date="max(measure_date)",
            n_days="count(own)",
            last_alive="max(IF(is_alive, measure_date, NULL))",
            dead="collect_list(IF(is_dead, measure_date, NULL))",
        )
    )
    return date_ranges_df.selectExpr(
        "*", "filter(dead, day -> coalesce(day > last_alive, true)) AS dead_days"
    )


def _select_best_fits(
    levels_df: DataFrame, register_df: DataFrame, min_days: int
) -> DataFrame:
    """Select each series' best-fitting jump or drift relative to its ``road`` and to the ``network``."""
    gain = "greatest(jump.gain, line_gain)"
    variance = f"greatest({ratio(f'squares + odd_squares - {gain}', 'n_days - 2')}, {_MIN_VARIANCE})"
    fit = f"""struct(
        IF(is_jump, 'jump', 'drift') AS kind,
        IF(is_jump, jump.measure_date, first_date) AS since,
        IF(is_jump, jump.step, rise) AS change,
        sqrt({gain} / {variance}) AS score,
        is_jump AND jump.refitted AS refitted,
        n_sites
    )"""
    return (
        _fit_step_and_linear_models(
            _compute_relative_levels(levels_df, register_df), min_days
        )
        .selectExpr("*", "jump.gain >= line_gain AS is_jump")
        .groupBy(*SERIES_KEY)
        .agg(
            *named(
                **{
                    reference: f"max(IF(against = '{reference}', {fit}, NULL))"
                    for reference in ("road", "network")
                }
            )
        )
    )


def _compute_relative_levels(levels_df: DataFrame, register_df: DataFrame) -> DataFrame:
    """Compute each daily ``level`` relative to the road and the network, one row per ``against`` value.

    Each reference level is the median across its sites. With two middle values, a fallback is
    clamped to the range between them: the network level for a road, and zero for the network.
    If there are no other sites to compare with, the fallback is used directly.
    """
    site_levels_df = levels_df.groupBy("site_id", "measure_date").agg(
        *named(site=_median("IF(suspect, NULL, own)"))
    )
    site_days_df = checkpoint(
        with_site_version_as_of(
            site_levels_df, register_df, "road_number", "equipment", "lane_count"
        )
    )
    median_bounds = "(count(site) AS n, percentile_approx(site, 0.5) AS low, -percentile_approx(-site, 0.5) AS high)"
    n_other_sites = "coalesce({0}.n - int(site IS NOT NULL), 0)"
    reference_level = f"IF({n_other_sites} > 0, least(greatest({{1}}, {{0}}.low), {{0}}.high), {{1}})".format
    network_level = reference_level("network", "0")
    road_levels_df = site_days_df.groupBy("road_number", "measure_date").agg(
        *named(road=median_bounds)
    )
    reference_df = site_days_df.join(
        site_days_df.groupBy("measure_date").agg(*named(network=median_bounds)),
        "measure_date",
    ).join(road_levels_df, ["road_number", "measure_date"], "left")
    return levels_df.join(reference_df, ["site_id", "measure_date"]).selectExpr(
        *SERIES_KEY,
        "measure_date",
        "unix_date(measure_date) AS day",
        "struct(equipment, lane_count) AS fitting",
        f"""stack(
            2,
            'road', own - {reference_level("road", network_level)}, {n_other_sites.format("road")},
            'network', own - {network_level}, {n_other_sites.format("network")}
        ) AS (against, level, n_sites)""",
    )


def _fit_step_and_linear_models(levels_df: DataFrame, min_days: int) -> DataFrame:
    """Fit the best step (``jump``) and a linear trend per series, each with its explained sum of squares."""
    series_window = f"PARTITION BY {', '.join(SERIES_KEY)}, against"
    ordered_window = f"{series_window} ORDER BY measure_date"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    centered_window = f"{ordered_window} ROWS BETWEEN {min_days - 1} PRECEDING AND {min_days - 1} FOLLOWING"
    # A rolling median preserves steps and drift while suppressing short runs of outliers.
    smoothed_df = (
        levels_df.withColumnRenamed("level", "measured")
        .selectExpr(
            "*",
            f"measured - {_middle_value('measured', f'OVER ({centered_window})')} AS off",
        )
        .selectExpr(
            "*",
            f"IF(abs(off) > {_OUTLIER_DAY_THRESHOLD}, off, 0) AS odd",
            "measured - odd AS level",
        )
    )
    splits_df = smoothed_df.select(
        "*",
        *named(
            n=f"count(*) OVER ({series_window})",
            n_before=f"count(*) OVER ({preceding_window})",
            above_before=f"avg(level) OVER ({series_window}) - avg(level) OVER ({preceding_window})",
            refitted=f"NOT fitting <=> lag(fitting) OVER ({ordered_window})",
        ),
    ).selectExpr("*", "above_before * n / (n - n_before) AS step")
    gain = "pow(step, 2) * n_before * (n - n_before) / n"
    candidate = f"struct({gain} AS gain, measure_date, step, refitted)"
    fit_aggregates = named(
        n_days="count(*)",
        first_date="min(measure_date)",
        n_sites="bigint(round(avg(n_sites)))",
        squares="var_pop(level) * count(*)",
        odd_squares="sum(odd * odd)",
        jump=f"max(IF(least(n_before, n - n_before) >= {min_days}, {candidate}, NULL))",
        line_gain=ratio("pow(regr_sxy(level, day), 2)", "regr_sxx(level, day)"),
        rise="regr_slope(level, day) * (max(day) - min(day))",
    )
    return (
        splits_df.groupBy(*SERIES_KEY, "against")
        .agg(*fit_aggregates)
        .filter("jump IS NOT NULL")
    )
