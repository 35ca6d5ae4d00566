"""Backfill and batch retraction for published gold tables. Both are idempotent and rewrite only affected dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from lanewise.functions.expressions import key_hash
from lanewise.models.fields import MEASUREMENT_KEY, TEST_FILES
from lanewise.operators.joins import BatchSet, KeyPrefilter, join_null_safe
from lanewise.operators.lineage import checkpoint
from lanewise.plans.incremental import (
    DAILY_MODELS,
    build_fact_rows,
    refresh_daily,
    rewrite_facts,
)
from lanewise.sources.table import NULL_DATE, date_of, in_date_partitions
from lanewise.sources.warehouse import Warehouse


def in_date_range(start_date: date, end_date: date) -> str:
    """Return a SQL predicate for ``measure_date`` within an inclusive range; false for null dates."""
    return f"(measure_date IS NOT NULL AND measure_date BETWEEN DATE '{start_date}' AND DATE '{end_date}')"


def backfill(
    warehouse: Warehouse,
    measurements: DataFrame,
    start_date: date,
    end_date: date,
    excluded_files: Sequence[str] = TEST_FILES,
) -> None:
    """Rebuild the facts from ``start_date`` to ``end_date`` inclusive, leaving other dates unchanged."""
    if start_date > end_date:
        raise ValueError(f"The range from {start_date} to {end_date} runs backwards.")
    rebuilt = build_fact_rows(
        warehouse,
        measurements.filter(in_date_range(start_date, end_date)),
        None,
        excluded_files,
    )
    warehouse.facts.sync_columns(rebuilt.schema)
    existing_dates = set(map(date_of, warehouse.facts.version().parts)) - {NULL_DATE}
    affected_dates = [
        day
        for day in existing_dates
        if start_date <= date.fromisoformat(day) <= end_date
    ]
    warehouse.facts.replace_parts(affected_dates, rebuilt)
    _refresh_existing_daily_tables(warehouse)


def withdraw_batches(
    warehouse: Warehouse,
    measurements: DataFrame,
    batches: DataFrame,
    excluded_files: Sequence[str] = TEST_FILES,
) -> DataFrame:
    """Permanently retract batches from gold and restore the versions they superseded.

    Returns one row per retracted fact, with an ``outcome`` of ``restored`` or ``removed``. The
    batches remain in bronze and silver.
    """
    retracted_batches = BatchSet(checkpoint(batches.select("batch_id").distinct()))
    retraction_log = warehouse.withdrawn_batches
    if new_retractions := BatchSet(
        retracted_batches.rows.join(retraction_log.read(), "batch_id", "left_anti")
    ):
        retraction_log.append(new_retractions.rows)

    facts = warehouse.facts
    retracted_facts, affected_dates = facts.locate(
        retracted_batches.only(facts.read()).selectExpr(
            *MEASUREMENT_KEY, "measure_date", "record_id AS old_record_id"
        )
    )
    key_prefilter = KeyPrefilter(
        retracted_facts.selectExpr(key_hash(MEASUREMENT_KEY)), MEASUREMENT_KEY
    )
    candidates = key_prefilter.candidates(
        measurements.filter(in_date_partitions("measure_date", affected_dates))
    )
    candidate_facts = build_fact_rows(warehouse, candidates, None, excluded_files)
    restored_facts = checkpoint(
        join_null_safe(candidate_facts, retracted_facts, MEASUREMENT_KEY, "left_semi")
    )
    if affected_dates:
        facts.sync_columns(restored_facts.schema)
        rewrite_facts(
            facts,
            affected_dates,
            restored_facts,
            retracted_batches.others(facts.read(affected_dates)),
        )
    _refresh_existing_daily_tables(warehouse)
    return join_null_safe(
        retracted_facts, restored_facts, MEASUREMENT_KEY, "left"
    ).selectExpr(
        *MEASUREMENT_KEY,
        "old_record_id",
        "IF(record_id IS NULL, 'removed', 'restored') AS outcome",
        "record_id AS new_record_id",
        "flow",
        "speed",
        "quality_status",
    )


def _refresh_existing_daily_tables(warehouse: Warehouse) -> None:
    refresh_daily(
        warehouse,
        [name for name in DAILY_MODELS if warehouse.gold_table(name).exists()],
    )
