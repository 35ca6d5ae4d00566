"""Job entry points for builds, incremental loads and repairs over a dataset directory.

Each job runs in a fresh warehouse. Incremental jobs replay the dataset's history: each run
reads the batches loaded before its cutoff, or all loaded batches if the cutoff is None.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.functions import measures
from lanewise.functions.expressions import literal, named
from lanewise.models import gold, silver
from lanewise.models.fields import MEASUREMENT_KEY
from lanewise.models.layers import Layers
from lanewise.models.silver import loaded_batches
from lanewise.operators.joins import BatchSet, join_null_safe
from lanewise.operators.lineage import checkpoint
from lanewise.plans import editions, maintenance, recovery, repair
from lanewise.plans.build import BuildOptions, build, load_and_build
from lanewise.plans.incremental import (
    from_raw,
    refresh_daily,
    refresh_facts,
    refresh_layers,
    refresh_silver,
)
from lanewise.quality import screening
from lanewise.session import job_folder
from lanewise.sources import landing
from lanewise.sources.dataset import Dataset
from lanewise.sources.warehouse import Warehouse

NEW_YEAR_CUT_OFF = "2025-01-01T00:00:00Z"
MARCH_CUT_OFF = "2025-03-01T00:00:00Z"
CUT_OFFS = (NEW_YEAR_CUT_OFF, MARCH_CUT_OFF, None)
JANUARY_BATCHES = f"batch_time >= TIMESTAMP '{NEW_YEAR_CUT_OFF}' AND batch_time < TIMESTAMP '2025-02-01T00:00:00Z'"

CutOffs = Sequence[str | None]

_READING_COLUMNS = ("record_id", "flow", "speed", "quality_status")


def _merge_loaded_batches(
    warehouse: Warehouse, data: Dataset, cutoff: str | None = None, run_number: int = 1
) -> None:
    source = from_raw(data.records, data.ledger)
    refresh_facts(
        warehouse, source, loaded_batches(data.ledger, cutoff), run_number=run_number
    )


def _split_at_cut_off(data: Dataset, cutoff: str) -> list[tuple[DataFrame, DataFrame]]:
    """Return two (ledger, records) pairs: batches last updated before the cutoff, and the rest."""
    early_batches = BatchSet(
        data.ledger.filter(f"updated_at < TIMESTAMP {literal(cutoff)}")
    )
    return [
        (filter_fn(data.ledger), filter_fn(data.records))
        for filter_fn in (early_batches.only, early_batches.others)
    ]


def _append_to_bronze(
    warehouse: Warehouse, ledger: DataFrame, records: DataFrame
) -> None:
    warehouse.records.append(records)
    warehouse.ledger.append(ledger)


def silver_incremental(
    spark: SparkSession, data_dir: str, cutoffs: CutOffs = (*CUT_OFFS, None)
) -> DataFrame:
    """Load the silver table incrementally and return it, with the run that inserted each row."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for run_number, cutoff in enumerate(cutoffs, 1):
        refresh_silver(
            warehouse,
            data.records,
            loaded_batches(data.ledger, cutoff),
            run_number=run_number,
        )
    return warehouse.measurements.read()


def hourly_incremental(
    spark: SparkSession, data_dir: str, cutoffs: CutOffs = (*CUT_OFFS, None)
) -> DataFrame:
    """Load the hourly fact table incrementally and return it."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for run_number, cutoff in enumerate(cutoffs, 1):
        _merge_loaded_batches(warehouse, data, cutoff, run_number)
    return warehouse.facts.read().drop("last_run")


def daily_incremental(
    spark: SparkSession, data_dir: str, cutoffs: CutOffs = CUT_OFFS
) -> DataFrame:
    """Refresh the daily totals incrementally and return them, with the run that last updated each row."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for run_number, cutoff in enumerate(cutoffs, 1):
        _merge_loaded_batches(warehouse, data, cutoff, run_number)
        refresh_daily(warehouse)
    return warehouse.daily_total.read()


def keyed_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = NEW_YEAR_CUT_OFF
) -> DataFrame:
    """Load the facts delivered before the cutoff, then upsert the later ones by measurement key."""
    data = Dataset(spark, data_dir)

    def build_facts(batch_predicate: str) -> DataFrame:
        measurements = silver.measurements(
            data.records, data.ledger.filter(batch_predicate)
        )
        return gold.hourly_facts(measurements).select(
            *MEASUREMENT_KEY, "measure_date", *_READING_COLUMNS
        )

    before_cutoff = f"updated_at < TIMESTAMP {literal(cutoff)}"
    table = Warehouse.fresh(spark).facts
    table.replace(build_facts(before_cutoff).withColumn("change", F.lit("kept")))
    table.upsert(build_facts(f"NOT {before_cutoff}"), MEASUREMENT_KEY, change="change")
    return table.read().drop("measure_date")


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2024, 12, 31),
    published_at: str = NEW_YEAR_CUT_OFF,
) -> DataFrame:
    """Build the facts as of ``published_at``, then backfill a date range from all batches."""
    data = Layers(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _merge_loaded_batches(warehouse, data, published_at)
    repair.backfill(warehouse, data.measurements(), start_date, end_date)
    return warehouse.facts.read().selectExpr(
        *MEASUREMENT_KEY,
        "record_id",
        "measure_date",
        "flow",
        "speed",
        "quality_status",
        f"{repair.in_date_range(start_date, end_date)} AS backfilled",
    )


def batch_retraction(
    spark: SparkSession, data_dir: str, batch_predicate: str = JANUARY_BATCHES
) -> DataFrame:
    """Retract the batches matching a ledger predicate and report the outcome for each affected fact."""
    data = Layers(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _merge_loaded_batches(warehouse, data)
    return repair.withdraw_batches(
        warehouse, data.measurements(), data.ledger.filter(batch_predicate)
    )


def build_with_test_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-model results of a test-gated build on unfiltered sources and after each batch filter."""
    data = Dataset(spark, data_dir)
    reports = {"all": build(Warehouse.fresh(spark), data.records, data.ledger)}
    valid_sources = screening.filter_valid_ledger_batches(data.records, data.ledger)
    warehouse = Warehouse.fresh(spark)
    reports["sound"] = build(warehouse, *valid_sources)
    silver_df = (
        warehouse.measurements.read() if warehouse.measurements.exists() else None
    )
    reports["clean"] = build(
        Warehouse.fresh(spark),
        *screening.filter_valid_key_batches(*valid_sources, silver_df),
    )
    model_results = (
        report.models.selectExpr(f"{literal(name)} AS build", "*")
        for name, report in reports.items()
    )
    return reduce(DataFrame.union, model_results)


def exports_to_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from landing files to daily totals, with non-blocking data tests."""
    data = Dataset(spark, data_dir)
    landing_dir, uploads = landing.unpack(data.export_files)
    warehouse = Warehouse.fresh(spark).adopt(data)
    load_and_build(
        warehouse,
        landing_dir,
        BuildOptions(gate=False),
        uploads=uploads,
        requests=data.requests,
    )
    return warehouse.daily_total.read().drop("last_run")


def gate_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the batches that block gold and report each batch's quarantine reason and row counts."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _append_to_bronze(warehouse, data.ledger, data.records)
    refresh_silver(warehouse, warehouse.records.read(), warehouse.ledger.read())
    return recovery.recover(warehouse).batches


def publish_layers(
    spark: SparkSession, data_dir: str, cutoff: str = NEW_YEAR_CUT_OFF
) -> DataFrame:
    """Publish an edition up to the cutoff, then a full one, summarizing each one's tables from a new session."""
    warehouse, summaries = Warehouse.fresh(spark), []
    for increment in _split_at_cut_off(Dataset(spark, data_dir), cutoff):
        _append_to_bronze(warehouse, *increment)
        edition = editions.publish(warehouse)
        for qualified_name, df in editions.read_published(
            spark.newSession(), warehouse.root
        ).items():
            layer, table_name = map(literal, qualified_name.split("."))
            flow_expr = next(
                (column for column in ("flow", "flow_sum") if column in df.columns),
                "NULL",
            )
            aggregates = {
                "n_rows": "count(*)",
                "flow_total": f"CAST(sum({flow_expr}) AS decimal(38,6))",
            }
            summaries.append(
                df.select(
                    *named(
                        edition=str(edition),
                        layer=layer,
                        table_name=table_name,
                        **aggregates,
                    )
                )
            )
    return reduce(DataFrame.union, summaries)


def storage_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge batches quarter by quarter, run table maintenance, and report fact and file metrics per date."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    utc_date = "date_from_unix_date(int(floor(unix_seconds(updated_at) / 86400)))"
    quarter_ends = (
        loaded_batches(data.ledger)
        .selectExpr(f"add_months(trunc({utc_date}, 'quarter'), 3)")
        .distinct()
    )
    cutoffs = [f"{end}T00:00:00Z" for (end,) in sorted(quarter_ends.collect())]
    for run_number, cutoff in enumerate(cutoffs or [None], 1):
        _merge_loaded_batches(warehouse, data, cutoff, run_number)

    facts = warehouse.facts
    files_before = checkpoint(
        maintenance.storage_by_date(facts).selectExpr(
            "measure_date", "n_files AS files_before"
        )
    )
    maintenance.maintain(warehouse, facts)
    storage_stats = join_null_safe(
        maintenance.storage_by_date(facts), files_before, ["measure_date"]
    )
    aggregates = {
        "n_facts": "count(*)",
        "n_batches": "count(DISTINCT batch_id)",
        "flow_sum": measures.flow_sum(),
    }
    daily_stats = facts.read().groupBy("measure_date").agg(*named(**aggregates))
    return join_null_safe(daily_stats, storage_stats, ["measure_date"]).selectExpr(
        "measure_date",
        *aggregates,
        "n_on_disk",
        "files_before",
        "n_files AS files_after",
    )
