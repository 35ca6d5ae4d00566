"""Raw data retention: move old batches that no fact references from the live store to the archive."""

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.operators.joins import BatchSet
from lanewise.operators.lineage import checkpoint
from lanewise.sources.warehouse import Warehouse

_MICROS_PER_DAY = 24 * 3600 * 1_000_000


def _with_count(batches: DataFrame, records: DataFrame, count_col: str) -> DataFrame:
    counts = records.groupBy("batch_id").agg(*named(**{count_col: "count(*)"}))
    return batches.join(counts, "batch_id", "left").fillna({count_col: 0})


def plan_retention(ledger: DataFrame, facts: DataFrame, days: int = 30) -> DataFrame:
    """Return each batch's ``action``: ``archive`` if loaded, expired and without facts, else ``keep``.

    Age is measured relative to the latest ledger update, so reruns produce the same plan.
    """
    latest_change = ledger.selectExpr("max(updated_at)").scalar()
    is_expired = f"unix_micros(latest_change) - unix_micros(updated_at) > {days * _MICROS_PER_DAY}"
    action = (
        f"IF(status = 'loaded' AND n_facts = 0 AND {is_expired}, 'archive', 'keep')"
    )
    return (
        _with_count(ledger, facts, "n_facts")
        .withColumn("latest_change", latest_change)
        .selectExpr("batch_id", f"{action} AS action", "n_facts")
    )


def archive_batches(
    warehouse: Warehouse,
    facts: DataFrame,
    days: int = 30,
    built: DataFrame | None = None,
) -> DataFrame:
    """Apply the plan from ``plan_retention`` and return it with live and archived record counts.

    If the facts may lag behind the ledger, pass the batches they were built from as ``built``.
    Other batches are then skipped, since their facts have not been built yet.

    Each batch is archived atomically before it is deleted from the live store. If a run is
    interrupted between the two steps, the next run only completes the deletion.
    """
    live = warehouse.records
    archive = warehouse.archive
    ledger = warehouse.ledger.read()
    if built is not None:
        ledger = ledger.join(built, "batch_id", "left_semi")
    plan = checkpoint(plan_retention(ledger, facts, days))
    to_archive = BatchSet(plan.filter("action = 'archive'"))
    if to_archive and (parts := live.parts_holding(to_archive.only)):
        archived_ids = archive.read().select("batch_id").distinct()
        if to_copy := BatchSet(
            to_archive.rows.join(archived_ids, "batch_id", "left_anti")
        ):
            archive.append(to_copy.only(live.read(parts)))
        live.replace_parts(parts, to_archive.others(live.read(parts)))
    plan_with_counts = _with_count(
        _with_count(plan, live.read(), "n_live"), archive.read(), "n_archived"
    )
    return plan_with_counts.selectExpr(
        "batch_id",
        "action",
        "n_live + n_archived AS n_records",
        "n_facts",
        "n_live",
        "n_archived",
    )
