"""Job entry points that build the models from a dataset directory.

Jobs that persist a table write it to a fresh warehouse, then read it back and return it.
"""

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.expressions import literal
from lanewise.models import gold, history, silver, sites, variants
from lanewise.models.layers import Layers
from lanewise.plans.incremental import replace_facts
from lanewise.sources.dataset import Dataset
from lanewise.sources.warehouse import Warehouse, publish_view


def silver_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table of typed records with their quality status and usability flags."""
    measurements = Layers(spark, data_dir).measurements()
    return Warehouse.fresh(spark).measurements.replace(measurements).read()


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a silver view of the measurement range and record counts per site and index."""
    summary_df = silver.site_summary(Layers(spark, data_dir).measurements())
    return publish_view("silver", "site_summary", summary_df)


def status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a silver view of record counts per day and quality status."""
    counts_df = silver.status_daily(Layers(spark, data_dir).measurements())
    return publish_view("silver", "status_daily", counts_df)


def hourly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: the latest version of each measurement, with lineage to its source row."""
    versions_df = gold.to_facts(
        gold.exclude_files(Layers(spark, data_dir).measurements())
    )
    return replace_facts(Warehouse.fresh(spark).facts, versions_df).read()


def daily_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily flow, weighted speed and coverage of total traffic per series."""
    return (
        Warehouse.fresh(spark)
        .daily_total.replace(Layers(spark, data_dir).daily_total())
        .read()
    )


def daily_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily flow, speed and coverage per series and vehicle category."""
    daily_df = gold.daily_category(Layers(spark, data_dir).facts())
    return Warehouse.fresh(spark).daily_category.replace(daily_df).read()


def daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the network-wide daily data quality metrics."""
    daily_df = gold.daily_quality(Layers(spark, data_dir).facts())
    return Warehouse.fresh(spark).daily_quality.replace(daily_df).read()


def reference_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current measurements with the reference flow and speed in their export."""
    return variants.reference_values(
        Layers(spark, data_dir).facts(variants.REFERENCE_FIELDS)
    )


def daily_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread of flow and speed per series."""
    return variants.daily_spread(
        Layers(spark, data_dir).total_hours(variants.SPREAD_FIELDS)
    )


def hourly_facts_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest measurements in UTC, so that no hour is lost at DST transitions."""
    return variants.hourly_facts_utc(
        Layers(spark, data_dir).measurements(variants.PERIOD_TEXT_FIELDS)
    )


def quarter_hours_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarter-hour exports to hourly values."""
    return variants.quarter_hours_to_hourly(Layers(spark, data_dir).facts())


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD type 2 history of each measurement, with validity intervals and change types."""
    return history.correction_history(Layers(spark, data_dir).measurements())


def kpi_restatement(
    spark: SparkSession, data_dir: str, since: str = "2025-01-01T00:00:00Z"
) -> DataFrame:
    """Return the daily totals restated by deliveries since the given timestamp."""
    measurements = Layers(spark, data_dir).measurements(["updated_at"])
    return history.kpi_restatement(
        measurements, f"updated_at < TIMESTAMP {literal(since)}"
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery latency quantiles and counts of late and redelivered measurements."""
    dataset = Dataset(spark, data_dir)
    ledger = silver.with_batch_number(dataset.ledger)
    measurements = silver.measurements(
        dataset.records, ledger, keep=["updated_at", "batch_number"]
    )
    return history.delivery_latency(measurements, batch="batch_number")


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the site dimension, with a validity interval for each version."""
    dimension_df = sites.site_dimension(Dataset(spark, data_dir).site_versions)
    return Warehouse.fresh(spark).site_dimension.replace(dimension_df).read()


def site_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site to the site that currently measures its location."""
    return sites.site_succession(Dataset(spark, data_dir).site_versions)


def colocated_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites that are at nearly the same location."""
    return sites.colocated_site_groups(Dataset(spark, data_dir).site_versions)
