"""Recover a build that failed its data tests by quarantining the batches that block it.

Bronze is never modified: a quarantined batch is recorded with its reason, and all later builds
skip it. The quarantine list is written first and every later step is idempotent, so an
interrupted recovery can simply be rerun.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named, is_in
from lanewise.models.fields import BATCH_STATUSES
from lanewise.operators.joins import BatchSet, join_batches
from lanewise.operators.lineage import checkpoint
from lanewise.plans.build import BuildOptions, BuildReport, build
from lanewise.plans.incremental import refresh_silver
from lanewise.plans.repair import withdraw_batches
from lanewise.quality.rules import key_rules
from lanewise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RecoveryReport:
    """Per-batch row counts and quarantine ``reason`` (if any), plus the report of the rebuild."""

    batches: DataFrame
    build: BuildReport


def diagnose_batches(
    records: DataFrame, ledger: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Return each batch's blocking ``reason``: unlisted, unknown_status, bad_measurements or null."""
    invalid_key = " OR ".join(rule.broken for rule in key_rules())
    silver_counts = measurements.groupBy("batch_id").agg(
        *named(n_offending=f"count_if({invalid_key})", n_silver_before="count(*)")
    )
    reason_expr = f"""
        CASE WHEN listed IS NULL THEN 'unlisted'
             WHEN {is_in("status", BATCH_STATUSES)} IS NOT TRUE THEN 'unknown_status'
             WHEN n_offending > 0 THEN 'bad_measurements' END
    """
    return (
        ledger.selectExpr("batch_id", "status", "true AS listed")
        .join(_counts(records, "n_records"), "batch_id", "full")
        .join(silver_counts, "batch_id", "left")
        .fillna(0)
        .selectExpr(
            "batch_id",
            f"{reason_expr} AS reason",
            "n_offending",
            "IF(reason IS NULL, 0, n_records) AS n_set_aside",
            "n_silver_before",
        )
    )


def recover(
    warehouse: Warehouse, options: BuildOptions | None = None
) -> RecoveryReport:
    """Quarantine batches flagged by ``diagnose_batches``, remove them from silver and gold, rebuild and retest."""
    options = options or BuildOptions()
    records = warehouse.records.read()
    ledger = warehouse.ledger.read()
    quarantine_log = warehouse.set_aside_batches
    refresh_silver(warehouse, records, ledger, field_map=options.field_map)
    diagnostics = checkpoint(
        diagnose_batches(records, ledger, warehouse.measurements.read()).join(
            quarantine_log.read(), "batch_id", "left_anti"
        )
    )
    blocking_batches = diagnostics.filter("reason IS NOT NULL")
    if not (quarantine_log.exists() and blocking_batches.isEmpty()):
        quarantine_log.append(blocking_batches)

    quarantined = BatchSet(quarantine_log.read())
    for table in (warehouse.measurements, warehouse.quarantine):
        if partitions := table.parts_holding(quarantined.only):
            table.replace_parts(partitions, quarantined.others(table.read(partitions)))
    if quarantined and warehouse.facts.exists():
        withdraw_batches(
            warehouse,
            warehouse.measurements.read(),
            quarantined.rows,
            options.excluded_files,
        )
    report = build(warehouse, records, ledger, options)

    facts = (
        warehouse.facts.read()
        if warehouse.facts.exists()
        else quarantined.rows.limit(0)
    )
    batch_summary = (
        diagnostics.filter("reason IS NULL")
        .unionByName(quarantine_log.read())
        .join(
            _counts(warehouse.measurements.read(), "n_silver_after"), "batch_id", "left"
        )
        .join(_counts(facts, "n_facts"), "batch_id", "left")
    )
    return RecoveryReport(batch_summary.fillna(0), report)


def get_quarantined_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter ledger rows or raw records to quarantined batches and add the quarantine ``reason``."""
    return join_batches(
        df, warehouse.set_aside_batches.read().select("batch_id", "reason")
    )


def _counts(df: DataFrame, alias: str) -> DataFrame:
    return df.groupBy("batch_id").count().toDF("batch_id", alias)
