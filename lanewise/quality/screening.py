"""Filter out batches that would fail a build, so that the rest can be published."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import is_in
from lanewise.models import silver
from lanewise.models.fields import BATCH_STATUSES
from lanewise.operators.joins import BatchSet
from lanewise.operators.lineage import checkpoint
from lanewise.quality.checks import find_rule_violations
from lanewise.quality.rules import key_rules


def filter_valid_ledger_batches(
    records: DataFrame, ledger: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return (records, ledger), excluding orphan records and batches with an unknown status."""
    valid_ledger = ledger.filter(is_in("status", BATCH_STATUSES))
    return BatchSet(valid_ledger).only(records), valid_ledger


def filter_valid_key_batches(
    records: DataFrame, ledger: DataFrame, silver_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (records, ledger), excluding batches that contain a measurement with an invalid key.

    Pass ``silver_df`` to avoid reparsing the payloads; it must be built from these same sources.
    """
    measurements = (
        silver.measurements(records, ledger) if silver_df is None else silver_df
    )
    violations = find_rule_violations(measurements, key_rules(), ["batch_id"])
    invalid_batches = BatchSet(checkpoint(violations.select("batch_id").distinct()))
    return invalid_batches.others(records), invalid_batches.others(ledger)
