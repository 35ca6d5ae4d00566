"""Incremental runs that produce the same tables as a full rebuild from the same batches.

A run marks its batches as processed last, and every earlier step is idempotent, so a run
interrupted at any point can safely be retried.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import key_hash
from lanewise.models import gold, silver
from lanewise.models.fields import FIELD_MAP, MEASUREMENT_KEY, TEST_FILES, VERSION_ORDER
from lanewise.models.staging import left_out_records, spread_for_parsing
from lanewise.operators.joins import BatchSet, KeyPrefilter
from lanewise.operators.lineage import checkpoint, saved_meanwhile
from lanewise.operators.ranking import latest, build_duplicate_key_filter
from lanewise.session import run_concurrently
from lanewise.sources.table import Table, Version, date_of, in_date_partitions
from lanewise.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MeasurementSource:
    """Provides all measurements for a set of batches. ``is_stored`` means they are cheap to re-read."""

    pick: Callable[[BatchSet], DataFrame]
    is_stored: bool = False

    def __call__(self, batches: BatchSet) -> DataFrame:
        return self.pick(batches)


def from_raw(
    records: DataFrame, ledger: DataFrame, field_map: Mapping[str, str] = FIELD_MAP
) -> MeasurementSource:
    """Create a measurement source from raw records. Only the requested batches are parsed."""
    return MeasurementSource(
        lambda batches: silver.measurements(
            batches.only(records), batches.only(ledger), field_map
        )
    )


def from_silver(measurements: DataFrame) -> MeasurementSource:
    """Create a measurement source from a stored silver table."""
    return MeasurementSource(lambda batches: batches.only(measurements), is_stored=True)


def exclude_batches(excluded_batches: Table, df: DataFrame) -> DataFrame:
    """Filter out rows whose batch is listed in an exclusion table, such as ``withdrawn_batches``."""
    return (
        BatchSet(excluded_batches.read()).others(df)
        if excluded_batches.exists()
        else df
    )


def next_run_partition(state: Version) -> str:
    """Return the next run's partition name. A retry reuses it and overwrites any partial output."""
    return f"after-{state.notes.get('n_finished', 0)}-runs"


class IncrementalRun:
    """Tracks the batches a table has yet to process, based on its ``processed_batches`` state table.

    State is stored separately because a batch may produce no output rows and must not be
    treated as new again. Runs are numbered from 1 unless the caller supplies ``number``.
    """

    def __init__(
        self,
        processed_batches: Table,
        batches: DataFrame,
        number: int | None,
        full_refresh: bool,
    ):
        if full_refresh:
            processed_batches.drop_parts(processed_batches.version().parts)
        state = processed_batches.version()
        self.number = number or state.notes.get("run", 0) + 1
        self.from_scratch = not state.parts
        self._n_finished = state.notes.get("n_finished", 0)
        self.part = next_run_partition(state)
        pending = batches.select("batch_id")
        if not self.from_scratch:
            pending = pending.join(processed_batches.read(), "batch_id", "left_anti")
        self.pending = BatchSet(checkpoint(pending))
        self._done = processed_batches

    @property
    def is_needed(self) -> bool:
        """Whether this is a full build or there are pending batches."""
        return self.from_scratch or bool(self.pending)

    def finish(self) -> None:
        """Mark the pending batches as processed."""
        self._done.append(
            self.pending.rows, run=self.number, n_finished=self._n_finished + 1
        )


def refresh_silver(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    *,
    full_refresh: bool = False,
    run_number: int | None = None,
    field_map: Mapping[str, str] = FIELD_MAP,
    strict: bool = False,
) -> None:
    """Append loaded batches that are not yet in silver, and quarantine their unparseable records.

    Each record ID belongs to one batch and batches are loaded in full, so appending new batches
    is equivalent to a merge on record ID, without scanning existing files.
    """
    ledger = exclude_batches(warehouse.set_aside_batches, ledger)
    run = IncrementalRun(
        warehouse.silver_batches,
        silver.loaded_batches(ledger),
        run_number,
        full_refresh,
    )
    if not run.is_needed:
        return

    def write_run_partition(table: Table, df: DataFrame) -> None:
        if run.from_scratch:
            table.replace(df, run.part)
        else:
            table.drop_parts([run.part])
            table.sync_columns(df.schema)
            table.append(df, run.part)

    records = run.pending.only(records)
    if not run.from_scratch:
        ledger = run.pending.only(ledger)
    if strict:
        silver.require_parseable(silver.field_texts(records, ledger, field_map))
    measurements = silver.measurements(spread_for_parsing(records), ledger, field_map)
    write_run_partition(
        warehouse.measurements,
        measurements.withColumn("added_in_run", F.lit(run.number)),
    )
    new_measurements = warehouse.measurements.read([run.part])
    write_run_partition(
        warehouse.quarantine,
        left_out_records(records, ledger, new_measurements, field_map),
    )
    run.finish()


def refresh_facts(
    warehouse: Warehouse,
    source: MeasurementSource,
    batches: DataFrame,
    *,
    full_refresh: bool = False,
    run_number: int | None = None,
    excluded_files: Sequence[str] = TEST_FILES,
) -> None:
    """Merge any unprocessed ``batches`` into the fact table."""
    run = IncrementalRun(warehouse.gold_batches, batches, run_number, full_refresh)
    if not run.is_needed:
        return
    delta = build_fact_versions(
        warehouse, source(run.pending), run.number, excluded_files
    )
    if run.from_scratch:
        replace_facts(warehouse.facts, delta, source.is_stored)
    else:
        merge_facts(warehouse.facts, delta, source.is_stored)
    run.finish()


def build_fact_rows(
    warehouse: Warehouse,
    measurements: DataFrame,
    run_number: int | None = None,
    excluded_files: Sequence[str] = TEST_FILES,
) -> DataFrame:
    """Build fact rows in their stored form, excluding withdrawn and set-aside batches.

    ``last_run`` is set to ``run_number``, which defaults to the last completed run.
    """
    last_run = run_number or warehouse.gold_batches.version().notes.get("run", 0)
    return gold.hourly_facts(
        _filter_eligible_measurements(warehouse, measurements), excluded_files
    ).withColumn("last_run", F.lit(last_run))


def build_fact_versions(
    warehouse: Warehouse,
    measurements: DataFrame,
    run_number: int,
    excluded_files: Sequence[str] = TEST_FILES,
) -> DataFrame:
    """Like ``build_fact_rows``, but leave deduplication to ``replace_facts`` and ``merge_facts``."""
    eligible_df = gold.exclude_files(
        _filter_eligible_measurements(warehouse, measurements), excluded_files
    )
    return gold.to_facts(eligible_df).withColumn("last_run", F.lit(run_number))


def _filter_eligible_measurements(
    warehouse: Warehouse, measurements: DataFrame
) -> DataFrame:
    for excluded_batches in (warehouse.withdrawn_batches, warehouse.set_aside_batches):
        measurements = exclude_batches(excluded_batches, measurements)
    return measurements


def replace_facts(facts: Table, versions: DataFrame, is_stored: bool = False) -> Table:
    """Overwrite the table with the latest version of each fact in ``versions``, and return it.

    Keys with a single version skip ranking and are shuffled only to group them by date.
    ``is_stored`` indicates that the versions are cheap to re-read.
    """
    with _materialize_if_needed(versions, is_stored) as incoming_df:
        duplicate_filter = build_duplicate_key_filter(incoming_df, MEASUREMENT_KEY)
        deduplicated_df = latest(
            duplicate_filter.candidates(incoming_df), MEASUREMENT_KEY, VERSION_ORDER
        )
        latest_df = facts.grouped(
            _sort_by_batch(deduplicated_df).unionByName(
                duplicate_filter.others(incoming_df)
            ),
            whole=True,
        )
        return facts.replace(
            gold.with_ids(latest_df, versions.columns), is_grouped=True
        )


def merge_facts(facts: Table, delta: DataFrame, is_stored: bool = False) -> None:
    """Upsert new fact versions, rewriting only the affected partitions.

    The latest version is kept regardless of arrival time, so merges are order-independent and
    idempotent. A key never changes partition, and the partition's other rows are preserved.
    """
    if not facts.exists():
        replace_facts(facts, delta, is_stored)
        return
    with _materialize_if_needed(delta, is_stored) as incoming_df:
        if partitions := facts.parts_for(incoming_df):
            facts.sync_columns(delta.schema)
            stored_df = facts.read(partitions)
            existing_df = stored_df.drop(*gold.FACT_IDS)
            duplicate_filter = build_duplicate_key_filter(
                incoming_df.unionByName(existing_df), MEASUREMENT_KEY
            )
            deduplicated_df = _get_latest_versions(
                duplicate_filter.candidates(incoming_df),
                duplicate_filter.candidates(existing_df),
            )
            upserted_df = gold.with_ids(
                _sort_by_batch(deduplicated_df).unionByName(
                    duplicate_filter.others(incoming_df)
                ),
                delta.columns,
            )
            rewrite_facts(
                facts, partitions, upserted_df, duplicate_filter.others(stored_df)
            )


def _get_latest_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest version of each key. Only keys that may be in ``existing_df`` are ranked twice."""
    existing_keys = KeyPrefilter(
        existing_df.selectExpr(key_hash(MEASUREMENT_KEY)), MEASUREMENT_KEY
    )
    updates_df = latest(
        existing_keys.candidates(incoming_df), MEASUREMENT_KEY, VERSION_ORDER
    )
    merged_df = latest(
        updates_df.unionByName(existing_df),
        MEASUREMENT_KEY,
        VERSION_ORDER,
        highest=["last_run"],
    )
    return merged_df.unionByName(
        latest(existing_keys.others(incoming_df), MEASUREMENT_KEY, VERSION_ORDER)
    )


def _sort_by_batch(ranked_df: DataFrame) -> DataFrame:
    """Restore batch order within partitions after ranking, so the next shuffle compresses far better."""
    # Spark optimizes away a sort before a shuffle unless its output is observed.
    sorted_df = ranked_df.sortWithinPartitions(
        "batch_time", "batch_id", "source_row_number"
    )
    return sorted_df.observe("ranked_facts", F.count("*").alias("n_facts"))


def rewrite_facts(
    facts: Table,
    partitions: Collection[str],
    upserted_df: DataFrame,
    unchanged_df: DataFrame,
) -> None:
    """Overwrite ``partitions`` with the upserted rows and the unchanged ones, which are already partitioned."""
    if facts.worth_regrouping(partitions):
        facts.replace_parts(partitions, upserted_df.unionByName(unchanged_df))
    else:
        grouped_df = gold.with_ids(facts.grouped(upserted_df), upserted_df.columns)
        facts.replace_parts(
            partitions, grouped_df.unionByName(unchanged_df), is_grouped=True
        )


def _materialize_if_needed(
    versions: DataFrame, is_stored: bool
) -> AbstractContextManager[DataFrame]:
    return (nullcontext if is_stored else saved_meanwhile)(
        versions.drop(*gold.FACT_IDS)
    )


def _daily_total(facts: DataFrame) -> DataFrame:
    audit_aggs = {"last_run": "max(last_run)"} if "last_run" in facts.columns else {}
    return gold.daily_total(facts, **audit_aggs)


DAILY_MODELS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_total": _daily_total,
    "daily_category": gold.daily_category,
    "daily_quality": gold.daily_quality,
}


def refresh_daily(
    warehouse: Warehouse, table_names: Collection[str] = DAILY_MODELS
) -> None:
    """Refresh the daily tables from the fact table, regardless of what modified it.

    Each table records the fact table version it was computed from, and recomputes the
    dates that have changed since.
    """
    run_concurrently(
        warehouse.spark,
        *(partial(_refresh_daily_table, warehouse, name) for name in table_names),
    )


def _refresh_daily_table(warehouse: Warehouse, name: str) -> None:
    facts = warehouse.facts
    table = warehouse.gold_table(name)
    model = DAILY_MODELS[name]
    current_version = facts.version().number
    processed_version = table.version().notes.get("facts_version")
    if processed_version == current_version:
        return
    changed_partitions = facts.changed_parts(processed_version or 0)
    if table.version().n_buckets != facts.version().n_buckets:
        changed_partitions = set(map(date_of, changed_partitions))
    recomputed_df = model(facts.read(changed_partitions))
    if processed_version is None:
        table.replace(recomputed_df, facts_version=current_version)
    elif not table.fits(recomputed_df.schema):
        table.replace(model(facts.read()), facts_version=current_version)
    elif table.partition_by:
        table.replace_parts(
            changed_partitions, recomputed_df, facts_version=current_version
        )
    else:
        unchanged_df = table.read().filter(
            f"NOT {in_date_partitions('measure_date', changed_partitions)}"
        )
        table.replace(
            unchanged_df.unionByName(recomputed_df), facts_version=current_version
        )


def refresh_layers(
    warehouse: Warehouse,
    field_map: Mapping[str, str] = FIELD_MAP,
    excluded_files: Sequence[str] = TEST_FILES,
) -> None:
    """Refresh silver and gold from the stored bronze tables without running data tests."""
    refresh_silver(
        warehouse,
        warehouse.records.read(),
        warehouse.ledger.read(),
        field_map=field_map,
    )
    source = from_silver(warehouse.measurements.read())
    refresh_facts(
        warehouse,
        source,
        warehouse.silver_batches.read(),
        excluded_files=excluded_files,
    )
    refresh_daily(warehouse)
