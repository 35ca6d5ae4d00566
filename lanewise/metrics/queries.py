"""Job entry points that run the standard dashboard queries on a dataset directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lanewise.metrics import sketches
from lanewise.metrics.explore import explore, roll_up, subtotals
from lanewise.models import gold
from lanewise.models.layers import Layers


def explore_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's winter flow and speed trend for the first two lanes, newest first."""
    return explore(
        Layers(spark, data_dir).daily_total(),
        "daily_total",
        metrics=["total_flow", "weighted_speed"],
        dimensions=["measure_date", "site_id", "lane"],
        filters=[
            "measure_date BETWEEN DATE '2024-11-01' AND DATE '2025-03-31'",
            "site_id IS NOT NULL",
            "lane IN ('lane1', 'lane2')",
        ],
        sort=["-measure_date", "-total_flow"],
    )


def hourly_metrics(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("measure_date", "measure_hour", "vehicle_category"),
) -> DataFrame:
    """Count distinct measurements by the given dimensions."""
    return roll_up(Layers(spark, data_dir).facts(), "hourly_facts", dimensions)


def total_metrics(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("site_id", "year", "month"),
) -> DataFrame:
    """Compute flow, weighted speed and coverage for total traffic."""
    return roll_up(Layers(spark, data_dir).daily_total(), "daily_total", dimensions)


def category_metrics(
    spark: SparkSession,
    data_dir: str,
    dimensions: Sequence[str] = ("vehicle_category", "year", "iso_week"),
) -> DataFrame:
    """Compute flow and weighted speed for each vehicle category."""
    daily_df = gold.daily_category(Layers(spark, data_dir).facts())
    return roll_up(daily_df, "daily_category", dimensions)


def quality_metrics(
    spark: SparkSession, data_dir: str, dimensions: Sequence[str] = ("year", "month")
) -> DataFrame:
    """Count delivered periods, data errors and technical exclusions."""
    return roll_up(
        gold.daily_quality(Layers(spark, data_dir).facts()), "daily_quality", dimensions
    )


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow, speed and coverage with subtotals by month, site and lane."""
    return subtotals(
        Layers(spark, data_dir).daily_total(),
        "daily_total",
        levels={
            "month_site_lane": ["month_start", "site_id", "lane"],
            "month_site": ["month_start", "site_id"],
            "month": ["month_start"],
            "site_lane": ["site_id", "lane"],
            "site": ["site_id"],
            "all": [],
        },
        metrics=["total_flow", "n_full_hours", "weighted_speed", "flow_coverage"],
        n_sites="count(DISTINCT site_id)",
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles per vehicle category, by month and overall."""
    return sketches.approx_speed_quantiles(Layers(spark, data_dir).facts())


def approx_distinct_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct measurement and site counts per day, per month and overall."""
    return sketches.approx_distinct_measurements(Layers(spark, data_dir).measurements())
