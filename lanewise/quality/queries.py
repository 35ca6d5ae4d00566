"""Job entry points for data quality checks, audits and profiling over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.models import gold, silver
from lanewise.models.fields import MEASUREMENT_KEY, VERSION_ORDER
from lanewise.models.layers import Layers
from lanewise.models.variants import REFERENCE_FIELDS
from lanewise.operators.lineage import materialize_columns
from lanewise.quality import audits, exports, rules
from lanewise.quality.suite import run_suite
from lanewise.sources.dataset import Dataset
from lanewise.sources.warehouse import Warehouse


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 42 data quality checks across the three layers and return their failure counts."""
    data = Layers(spark, data_dir)
    columns = [*MEASUREMENT_KEY, "measure_date", "quality_status", "file_name"]
    measurements = materialize_columns(
        data.measurements(), [*columns, *VERSION_ORDER, "record_id"]
    )
    facts = materialize_columns(
        gold.hourly_facts(measurements, is_stored=True),
        [*columns, "natural_key", "is_total"],
    )
    return run_suite(
        {
            "ingestion_batches": data.ledger,
            "raw_records": data.records,
            "silver_measurements": measurements,
            "site_summary": silver.site_summary(measurements),
            "status_daily": silver.status_daily(measurements),
            "hourly_facts": facts,
            "daily_total": gold.daily_total(facts),
            "daily_category": gold.daily_category(facts),
            "daily_quality": gold.daily_quality(facts),
        }
    )


def unreadable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable records and return every field that failed to parse."""
    data = Dataset(spark, data_dir)
    unparseable_records = silver.get_unparseable_records(
        silver.field_texts(data.records, data.ledger)
    )
    return silver.explode_parse_errors(
        Warehouse.fresh(spark).quarantine.replace(unparseable_records).read()
    )


def check_required_and_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements with a null required field or a period that does not end after it starts."""
    return rules.required_and_period(Layers(spark, data_dir).measurements())


def check_source_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records without a ledger row, and ledger rows with an unknown status."""
    data = Dataset(spark, data_dir)
    return rules.source_integrity(data.records, data.ledger)


def check_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find measurements with inconsistent values, counts, flags or reference values."""
    return rules.plausibility(Layers(spark, data_dir).measurements(REFERENCE_FIELDS))


def check_site_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid coordinates, dangling successor references and measured sites missing from the register."""
    data = Layers(spark, data_dir)
    return rules.site_register(data.site_versions, data.measurements())


def check_declared_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each loaded export's measurements start within its declared period."""
    data = Dataset(spark, data_dir)
    return rules.declared_period(data.records, data.ledger)


def duplicate_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate records at the planned grain and flag conflicting readings."""
    return audits.duplicate_grain_report(
        Layers(spark, data_dir).measurements(["direction"])
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's raw record count across the layers."""
    data = Dataset(spark, data_dir)
    return audits.layer_reconciliation(data.records, data.ledger)


def request_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sites and days in each export request with those delivered."""
    data = Layers(spark, data_dir)
    return audits.request_completeness(data.requests, data.measurements(["request_id"]))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of facts joined to their source records."""
    data = Layers(spark, data_dir)
    return audits.audit_sample(data.facts(), data.records)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the presence, types and value ranges of every key in the raw payloads."""
    return exports.field_profile(Dataset(spark, data_dir).records)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added or removed in each loaded export."""
    data = Dataset(spark, data_dir)
    return exports.schema_drift(data.records, data.ledger)
