"""Traffic analysis jobs that run against a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.analytics import (
    calibration,
    capacity,
    carriageways,
    congestion,
    continuity,
    jams,
    network,
    patterns,
    sensors,
)
from lanewise.models.layers import Layers


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in which a series has no full-hour records."""
    return continuity.missing_hour_gaps(Layers(spark, data_dir).total_hours())


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily coverage, including hours and days with no records."""
    return continuity.calendar_coverage(Layers(spark, data_dir).total_hours())


def gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate flow across short gaps in the hourly series."""
    return continuity.gap_interpolation(Layers(spark, data_dir).total_hours())


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical flow and speed per series and hour of the week."""
    return patterns.weekly_profile(Layers(spark, data_dir).total_hours())


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the morning and afternoon peak hour per site and day."""
    return patterns.peak_hours(Layers(spark, data_dir).total_hours())


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling flow and speed trends per series."""
    return patterns.rolling_trend(Layers(spark, data_dir).daily_total())


def average_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly average daily traffic for workdays, weekends and all days."""
    return patterns.average_daily_traffic(Layers(spark, data_dir).daily_total())


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle category's daily share of total traffic."""
    return patterns.category_shares(Layers(spark, data_dir).facts())


def speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly speed percentiles per site."""
    return patterns.speed_percentiles(Layers(spark, data_dir).total_hours())


def design_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30th busiest complete hour per site and year, and report its reliability."""
    return capacity.design_hour_volume(Layers(spark, data_dir).total_hours())


def peak_hour_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly traffic is distributed within each day's peak hour."""
    return capacity.peak_hour_factor(Layers(spark, data_dir).facts())


def road_direction_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flow and speed by road and direction."""
    layers = Layers(spark, data_dir)
    return network.road_direction_daily(layers.total_hours(), layers.site_versions)


def stitched_site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily history per location across site replacements."""
    layers = Layers(spark, data_dir)
    return network.stitched_site_history(layers.total_hours(), layers.site_versions)


def busiest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest sites per month."""
    layers = Layers(spark, data_dir)
    return network.busiest_sites(layers.total_hours(), layers.site_versions)


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which speed is well below the series' free-flow speed."""
    return congestion.congestion_episodes(Layers(spark, data_dir).total_hours())


def travel_time_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly travel time indexes and lost vehicle hours per series."""
    return congestion.travel_time_reliability(Layers(spark, data_dir).total_hours())


def congestion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each traffic jam to its origin site and measure how far it spread."""
    layers = Layers(spark, data_dir)
    return jams.congestion_spread(
        layers.total_hours(), jams.RegisterRoadLayout(layers.site_versions)
    )


def carriageway_congestion_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion spread in metres along each carriageway, including densely measured corridors."""
    layers = Layers(spark, data_dir)
    return jams.congestion_spread(
        layers.traffic_hours(), jams.CarriagewayLayout(layers.site_positions)
    )


def carriageway_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly travel time and vehicle kilometres per carriageway."""
    layers = Layers(spark, data_dir)
    return carriageways.carriageway_travel_time(
        layers.traffic_hours(), layers.site_positions
    )


def sensor_fault_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours in which a sensor reported no usable flow or a constant flow."""
    return sensors.sensor_fault_runs(Layers(spark, data_dir).total_hours())


def flow_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usable hourly flows that are outliers for their series, hour and day type."""
    return sensors.flow_anomalies(Layers(spark, data_dir).total_hours())


def neighbour_flow_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly flow between nearby sites on the same road."""
    layers = Layers(spark, data_dir)
    return sensors.neighbour_flow_agreement(layers.total_hours(), layers.site_versions)


def sensor_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' flow for a persistent level shift or drift that suggests miscalibration."""
    layers = Layers(spark, data_dir)
    return calibration.sensor_level_shifts(layers.total_hours(), layers.site_versions)


def carriageway_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts and drift relative to each series' carriageway, including densely measured corridors."""
    layers = Layers(spark, data_dir)
    register = calibration.build_carriageway_register(layers.site_positions)
    return calibration.sensor_level_shifts(layers.traffic_hours(), register)
