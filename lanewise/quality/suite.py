"""Data quality checks that run on every build, declared per table and column."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lanewise.functions.expressions import literal, is_in
from lanewise.models.fields import (
    BATCH_STATUSES,
    QUALITY_STATUSES,
    REQUIRED_FIELDS,
    TEST_FILES,
)
from lanewise.models.gold import IS_TOTAL
from lanewise.operators.joins import row_range_salt
from lanewise.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Rule,
    Tables,
    Unique,
    UniqueDigest,
    count_failures,
)

Suite = Mapping[str, Sequence[Check]]

PERIOD_ORDER = Rule("period_order", "period_start >= period_end")
NO_TEST_FILE = Rule("no_test_file", is_in("file_name", TEST_FILES))
TOTAL_FLAG = Rule("total_flag", f"NOT (is_total <=> {IS_TOTAL})")
NO_TOTAL_CATEGORY = Rule("no_total_category", IS_TOTAL)


def _not_null(*columns: str) -> list[Check]:
    return [NotNull(column) for column in columns]


SUITE: Suite = {
    "ingestion_batches": [
        *_not_null("batch_id", "object_key", "status"),
        Unique("batch_id"),
        Unique("object_key"),
        AcceptedValues("status", BATCH_STATUSES),
    ],
    "raw_records": [
        *_not_null("batch_id", "source_row_number", "payload"),
        Relationship(
            "batch_id", parent="ingestion_batches", spread_by=row_range_salt()
        ),
    ],
    "silver_measurements": [
        *_not_null("record_id", "batch_id", "source_row_number", "site_id"),
        *_not_null("period_start", "period_end", "quality_status"),
        UniqueDigest("record_id"),
        AcceptedValues("quality_status", QUALITY_STATUSES),
        PERIOD_ORDER,
    ],
    "site_summary": _not_null("site_id", "site_index"),
    "status_daily": _not_null("measure_date", "quality_status"),
    "hourly_facts": [
        *_not_null("natural_key", *REQUIRED_FIELDS, "is_total", "quality_status"),
        UniqueDigest("natural_key"),
        NO_TEST_FILE,
        TOTAL_FLAG,
    ],
    "daily_total": _not_null("measure_date", "site_id"),
    "daily_category": [
        *_not_null("measure_date", "site_id", "vehicle_category"),
        NO_TOTAL_CATEGORY,
    ],
    "daily_quality": [NotNull("measure_date"), Unique("measure_date")],
}


def build_suite(excluded_files: Sequence[str]) -> Suite:
    """Return a suite that checks gold for ``excluded_files`` instead of the default test files."""
    rule = Rule(NO_TEST_FILE.name, is_in("file_name", excluded_files))
    return {
        table: [rule if check is NO_TEST_FILE else check for check in checks]
        for table, checks in SUITE.items()
    }


def run_suite(tables: Tables, suite: Suite = SUITE) -> DataFrame:
    """Return one row per check with its failure count. A failing check does not stop the others."""
    results = [
        count_failures(tables[name], checks, tables).selectExpr(
            f"{literal(name)} AS table_name", "*", "n_failures = 0 AS passed"
        )
        for name, checks in suite.items()
    ]
    return reduce(DataFrame.union, results)


def get_failing_rows(
    tables: Tables,
    table: str,
    check_name: str,
    column: str | None = None,
    suite: Suite = SUITE,
) -> DataFrame:
    """Return the rows that fail a single check reported by ``run_suite``."""
    for check in suite[table]:
        if (check.name, check.column) == (check_name, column):
            return check.offenders(tables[table], tables)
    raise KeyError(f"{table} has no test {check_name} on {column}.")
