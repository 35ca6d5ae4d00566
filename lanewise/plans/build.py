"""Build and test all silver and gold models from the source tables or a landing folder."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from lanewise.ingest.loader import LoadReport, ingest_folder
from lanewise.models import silver
from lanewise.models.fields import FIELD_MAP, TEST_FILES
from lanewise.plans.incremental import (
    DAILY_MODELS,
    from_silver,
    refresh_daily,
    refresh_facts,
    refresh_silver,
    exclude_batches,
)
from lanewise.quality.checks import Rule, Tables
from lanewise.quality.suite import Suite, run_suite, build_suite
from lanewise.session import run_concurrently
from lanewise.sources.warehouse import Warehouse, publish_view

log = logging.getLogger(__name__)

SOURCES = ("ingestion_batches", "raw_records")

# Build steps in dependency order, as (input tables, output models).
STEPS = (
    (SOURCES, ("staged_records",)),
    (("staged_records",), ("silver_measurements",)),
    (("silver_measurements",), ("site_summary", "status_daily", "hourly_facts")),
    (("hourly_facts",), ("daily_total", "daily_category", "daily_quality")),
)
MODELS = tuple(model for _, models in STEPS for model in models)

# Every row fails this rule, so its failure count gives the row count in the same pass as the tests.
_ROW_COUNT = Rule("row_count", "true")


class BuildFailed(RuntimeError):
    """A data test failed during a build."""


@dataclass(frozen=True)
class BuildOptions:
    """Build settings. With ``gate`` enabled, models downstream of a failed test are skipped."""

    gate: bool = True
    full_refresh: bool = False
    strict: bool = False
    field_map: Mapping[str, str] = field(default_factory=FIELD_MAP.copy)
    excluded_files: Sequence[str] = TEST_FILES


@dataclass(frozen=True)
class BuildReport:
    """The state of every model, the result of every test that ran, and the tables that failed."""

    models: DataFrame
    tests: DataFrame
    failed_tables: Sequence[str]

    @property
    def succeeded(self) -> bool:
        """Whether every test passed."""
        return not self.failed_tables

    def raise_if_failed(self) -> None:
        """Raise ``BuildFailed`` if any test failed."""
        if not self.succeeded:
            raise BuildFailed(f"Data tests failed on {', '.join(self.failed_tables)}.")


def build(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    options: BuildOptions | None = None,
) -> BuildReport:
    """Test the sources, build and test the eight models in dependency order, and store the results.

    Tables are built incrementally. A skipped model keeps its previous output.
    Batches in ``set_aside_batches`` are excluded.
    """
    options = options or BuildOptions()
    sources = (
        exclude_batches(warehouse.set_aside_batches, df) for df in (ledger, records)
    )
    tables = dict(zip(SOURCES, sources))
    suite = build_suite(options.excluded_files)
    results = _run_checks(tables, SOURCES, suite)
    for inputs, models in STEPS:
        if options.gate and any(_count_failed_checks(results, name) for name in inputs):
            break
        build_tasks = (
            partial(_build_model, name, warehouse, tables, options) for name in models
        )
        tables.update(zip(models, run_concurrently(warehouse.spark, *build_tasks)))
        results += _run_checks(tables, models, suite)
    report = _report(warehouse, results)
    if not report.succeeded:
        log.warning("Data tests failed on %s", ", ".join(report.failed_tables))
    warehouse.test_results.append(
        report.tests.selectExpr("current_timestamp() AS tested_at", "*").coalesce(1)
    )
    return report


def load_and_build(
    warehouse: Warehouse,
    landing_dir: str,
    options: BuildOptions | None = None,
    **ingest_kwargs,
) -> tuple[LoadReport, BuildReport]:
    """Run the pipeline from a landing folder to gold, passing ``ingest_kwargs`` to ``ingest_folder``.

    Each layer tracks what it has processed, so repeating the call resumes an interrupted run.
    """
    load_report = ingest_folder(warehouse, landing_dir, **ingest_kwargs)
    return load_report, build(
        warehouse, warehouse.records.read(), warehouse.ledger.read(), options
    )


def publish_views(
    warehouse: Warehouse, field_map: Mapping[str, str] = FIELD_MAP
) -> None:
    """Register a warehouse's SQL views, under the same names, in a session that did not build it."""
    tables = {
        "ingestion_batches": publish_view("bronze", "batches", warehouse.ledger.read()),
        "raw_records": publish_view("bronze", "records", warehouse.records.read()),
    }
    tables["ingestion_batches"] = exclude_batches(
        warehouse.set_aside_batches, tables["ingestion_batches"]
    )
    with suppress(FileNotFoundError):
        for model in MODELS:
            tables[model] = _publish_model_view(model, warehouse, tables, field_map)


def _build_model(
    model: str, warehouse: Warehouse, tables: Tables, options: BuildOptions
) -> DataFrame:
    if model == "silver_measurements":
        refresh_silver(
            warehouse,
            tables["raw_records"],
            tables["ingestion_batches"],
            full_refresh=options.full_refresh,
            field_map=options.field_map,
            strict=options.strict,
        )
    elif model == "hourly_facts":
        refresh_facts(
            warehouse,
            from_silver(tables["silver_measurements"]),
            warehouse.silver_batches.read(),
            full_refresh=options.full_refresh,
            excluded_files=options.excluded_files,
        )
    elif model in DAILY_MODELS:
        refresh_daily(warehouse, [model])
    return _publish_model_view(model, warehouse, tables, options.field_map)


def _publish_model_view(
    model: str, warehouse: Warehouse, tables: Tables, field_map: Mapping[str, str]
) -> DataFrame:
    match model:
        case "staged_records":
            raw_fields = silver.field_texts(
                tables["raw_records"], tables["ingestion_batches"], field_map
            )
            return publish_view("silver", model, silver.staged_records(raw_fields))
        case "silver_measurements":
            return publish_view("silver", "measurements", warehouse.measurements.read())
        case "site_summary":
            return publish_view(
                "silver", model, silver.site_summary(tables["silver_measurements"])
            )
        case "status_daily":
            return publish_view(
                "silver", model, silver.status_daily(tables["silver_measurements"])
            )
        case _:
            return publish_view("gold", model, warehouse.gold_table(model).read())


def _run_checks(
    tables: Mapping[str, DataFrame], table_names: Sequence[str], suite: Suite
) -> list[Row]:
    """Test the named tables and return one row per check, plus one with each table's row count."""
    checks_by_table = {
        name: [_ROW_COUNT, *suite[name]] for name in table_names if name in suite
    }
    return run_suite(tables, checks_by_table).collect() if checks_by_table else []


def _exclude_row_counts(results: Sequence[Row]) -> list[Row]:
    return [row for row in results if row.check_name != _ROW_COUNT.name]


def _count_failed_checks(results: Sequence[Row], table_name: str) -> int:
    return sum(
        row.table_name == table_name and not row.passed
        for row in _exclude_row_counts(results)
    )


def _report(warehouse: Warehouse, results: Sequence[Row]) -> BuildReport:
    row_counts = {
        row.table_name: row.n_failures
        for row in results
        if row.check_name == _ROW_COUNT.name
    }
    failure_counts = {
        table_name: _count_failed_checks(results, table_name)
        for table_name in row_counts
    }
    # Silver has one row per staged record. Reuse its count to avoid parsing every payload in the view.
    if "silver_measurements" in row_counts:
        row_counts["staged_records"], failure_counts["staged_records"] = (
            row_counts["silver_measurements"],
            0,
        )

    def get_state(model: str) -> str:
        return (
            "skipped"
            if model not in row_counts
            else "failed" if failure_counts[model] else "passed"
        )

    def create_df(rows: Sequence[tuple], schema: str) -> DataFrame:
        columns = dict(zip(StructType.fromDDL(schema).names, zip(*rows)))
        return warehouse.spark.createDataFrame(pa.table(columns), schema)

    return BuildReport(
        models=create_df(
            [
                (
                    model,
                    get_state(model),
                    row_counts.get(model),
                    failure_counts.get(model),
                )
                for model in MODELS
            ],
            "model string, state string, n_rows bigint, n_failed_tests bigint",
        ),
        tests=create_df(
            _exclude_row_counts(results),
            "table_name string, check_name string, column_name string, n_failures bigint,"
            " passed boolean",
        ),
        failed_tables=[name for name, count in failure_counts.items() if count],
    )
