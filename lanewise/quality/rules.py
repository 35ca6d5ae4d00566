"""Validation rules that report violations in the sources, measurements, gold tables and site register."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.functions.clock import to_local_time, seconds_between
from lanewise.functions.expressions import named
from lanewise.functions.geo import NETWORK_BOUNDS, BoundingBox
from lanewise.models import silver
from lanewise.models.fields import BATCH_STATUSES, MEASUREMENT_KEY, REQUIRED_FIELDS
from lanewise.models.sites import deduplicate_versions
from lanewise.operators.joins import row_range_salt
from lanewise.quality import suite
from lanewise.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Rule,
    Unique,
    find_rule_violations,
    count_failures,
)

_MISSING_SENTINEL = -1
_GLOBE = BoundingBox(south=-90, north=90, west=-180, east=180)


def key_rules(required: Sequence[str] = REQUIRED_FIELDS) -> list[Rule]:
    """Return the rules for a valid measurement key: non-null required fields and period order."""
    return [
        *(NotNull(column, f"{column}_null") for column in required),
        suite.PERIOD_ORDER,
    ]


def required_and_period(
    measurements: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Find measurements with a null required field or a period that does not end after it starts."""
    output_columns = [
        "record_id",
        "object_key",
        "source_row_number",
        "site_id",
        "period_start",
        "period_end",
    ]
    return find_rule_violations(measurements, key_rules(required), output_columns)


def source_integrity(
    records: DataFrame,
    ledger: DataFrame,
    valid_statuses: Sequence[str] = BATCH_STATUSES,
    join_key: str = "batch_id",
) -> DataFrame:
    """Find raw records without a ledger row, and ledger rows with an unknown status."""
    orphans = Relationship(join_key, "ledger", row_range_salt()).offenders(
        records, {"ledger": ledger}
    )
    invalid_batches = AcceptedValues("status", valid_statuses).offenders(ledger)
    return orphans.selectExpr(
        "'orphan_record' AS rule", join_key, "source_row_number"
    ).unionByName(
        invalid_batches.selectExpr("'unknown_status' AS rule", join_key, "status"),
        allowMissingColumns=True,
    )


RAW_KEY = Unique("batch_id", "source_row_number")


def raw_key_report(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check that each batch in a raw table has row numbers starting at 2, with no duplicates or gaps.

    A batch is ``masked`` if its duplicates offset its gaps, which would make a load wrongly resume it.
    Use ``RAW_KEY.offenders`` to get the duplicate records.
    """
    key_counts = records.groupBy(*RAW_KEY.key).agg(*named(n="count(*)"))
    aggregates = {
        "n_stored": "sum(n)",
        "n_repeated": "count_if(n > 1)",
        "n_valid": "count_if(source_row_number >= 2)",
        "n_numbers": "count(*)",
    }
    batch_stats = key_counts.groupBy("batch_id").agg(
        *named(**aggregates, last_row="max(source_row_number)")
    )
    return (
        ledger.select("batch_id", "status")
        .join(batch_stats, "batch_id", "full")
        .fillna(dict.fromkeys(aggregates, 0) | {"last_row": 1})
        .selectExpr(
            "batch_id",
            "status",
            "n_stored",
            "n_repeated",
            "last_row",
            "greatest(last_row, 1) - 1 - n_valid AS n_missing",
            "n_repeated = 0 AND n_missing = 0 AND n_valid = n_numbers AS sound",
            "NOT sound AND n_stored + 1 = last_row AS masked",
        )
    )


FACT_CHECKS = (Unique(*MEASUREMENT_KEY), suite.NO_TEST_FILE, suite.TOTAL_FLAG)
CATEGORY_CHECKS = (suite.NO_TOTAL_CATEGORY,)


def gold_rules(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Count gold rule violations per site and date in the given fact and category tables.

    Use the checks in ``FACT_CHECKS`` and ``CATEGORY_CHECKS`` to get the failing rows.
    """
    group_by = ["site_id", "measure_date"]
    return (
        count_failures(facts, FACT_CHECKS, by=group_by)
        .union(count_failures(categories, CATEGORY_CHECKS, by=group_by))
        .filter("n_failures > 0")
        .selectExpr("check_name AS rule", *group_by, "n_failures")
    )


def plausibility(measurements: DataFrame) -> DataFrame:
    """Find measurements with out-of-range or inconsistent fields. Requires the reference fields."""

    def any_column_matches(template: str, *columns: str) -> str:
        return " OR ".join(f"({template.format(column)})" for column in columns)

    negative_template = f"{{0}} < 0 AND {{0}} <> {_MISSING_SENTINEL}"
    period_seconds = seconds_between("period_start", "period_end")
    rules = [
        Rule(
            "negative_mean",
            any_column_matches(
                negative_template, "flow_raw", "speed_raw", "weighted_speed_raw"
            ),
        ),
        Rule(
            "negative_count",
            any_column_matches(
                negative_template,
                "flow_obs",
                "speed_obs",
                "flow_minutes",
                "speed_minutes",
            ),
        ),
        Rule(
            "minutes_exceed_period",
            f"period_start < period_end AND greatest(flow_minutes, speed_minutes) * 60 > {period_seconds}",
        ),
        Rule(
            "no_observations",
            any_column_matches("{0}_usable AND {0}_obs = 0", "flow", "speed"),
        ),
        Rule(
            "odd_error_flag",
            any_column_matches("{0}_error NOT IN (0, 1)", "flow", "speed"),
        ),
        Rule(
            "reference_without_type",
            "reference_type IS NULL AND coalesce(reference_flow, reference_speed) IS NOT NULL",
        ),
    ]
    return find_rule_violations(
        measurements, rules, ["record_id", "batch_id", "site_id", "period_start"]
    )


def site_register(
    register: DataFrame, measurements: DataFrame, bounds: BoundingBox = NETWORK_BOUNDS
) -> DataFrame:
    """Find invalid coordinates, dangling successor references and measured sites missing from the register."""
    registered_sites = register.selectExpr("site_id AS registered").distinct()
    has_coordinates = (
        "(nanvl(latitude, NULL) IS NOT NULL AND nanvl(longitude, NULL) IS NOT NULL)"
    )
    rules = [
        Rule("coordinates_missing", f"NOT {has_coordinates}"),
        Rule("coordinates_invalid", f"{has_coordinates} AND NOT {_GLOBE.holds()}"),
        Rule("outside_area", f"{_GLOBE.holds()} AND NOT {bounds.holds()}"),
    ]
    versions = deduplicate_versions(register)
    successor_refs = versions.filter("successor_id IS NOT NULL").selectExpr(
        "'unknown_successor' AS rule",
        "site_id",
        "site_version",
        "successor_id AS registered",
    )
    measured_sites = (
        measurements.filter("site_id IS NOT NULL")
        .select("site_id")
        .distinct()
        .selectExpr(
            "'unregistered'", "site_id", "CAST(NULL AS bigint)", "site_id AS registered"
        )
    )
    unmatched_refs = successor_refs.union(measured_sites).join(
        registered_sites, "registered", "left_anti"
    )
    return find_rule_violations(
        versions, rules, ["site_id", "site_version"]
    ).unionByName(unmatched_refs.drop("registered"))


def declared_period(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Check whether each loaded batch's measurements start within its declared period."""
    period_columns = ["declared_from", "declared_to"]
    batches = silver.loaded_batches(ledger).select(
        "*",
        *named(
            declared_from=to_local_time("period_from"),
            declared_to=to_local_time("period_to"),
        ),
    )
    aggregates = {
        "n_records": "count(period_start)",
        "first_start": "min(period_start)",
        "last_start": "max(period_start)",
        "n_before": "count_if(period_start < declared_from)",
        "n_after": "count_if(period_start > declared_to)",
    }
    measurements_by_batch = silver.measurements(
        records, batches, keep=period_columns
    ).groupBy("batch_id")
    return (
        batches.join(
            measurements_by_batch.agg(*named(**aggregates)), "batch_id", "left"
        )
        .fillna(0, ["n_records", "n_before", "n_after"])
        .selectExpr(
            "batch_id",
            *period_columns,
            *aggregates,
            "n_before + n_after = 0 AS within_period",
        )
    )
