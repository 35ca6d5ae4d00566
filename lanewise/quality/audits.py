"""Pipeline audits: duplicate detection, row count reconciliation, completeness and samples for manual review."""

from pyspark.sql import DataFrame

from lanewise.functions.clock import to_local_time
from lanewise.functions.expressions import key_hash, named, is_in
from lanewise.models import silver
from lanewise.models.fields import (
    CORE_FIELDS,
    MEASUREMENT_KEY,
    TEST_FILES,
    VERSION_ORDER,
)
from lanewise.operators.joins import broadcast_if_small, join_null_safe
from lanewise.operators.lineage import checkpoint
from lanewise.operators.ranking import latest, top_n_per_group

PLANNED_GRAIN = (
    "site_id",
    "period_start",
    "period_end",
    "direction",
    "lane",
    "vehicle_category",
)


def duplicate_grain_report(measurements: DataFrame) -> DataFrame:
    """Report groups of duplicate records at ``PLANNED_GRAIN`` and flag conflicting readings.

    ``measurements`` must include the extra field ``direction``.
    """
    records = checkpoint(
        measurements.selectExpr(
            *PLANNED_GRAIN,
            "batch_id",
            "site_index",
            "struct(flow_raw, speed_raw) AS reading",
            f"{key_hash(PLANNED_GRAIN)} AS grain_hash",
        )
    )
    # The distinct counts expand each row three times, so filter out the many unique records first.
    duplicate_hashes = records.groupBy("grain_hash").count().filter("count > 1")
    aggregates = named(
        n_records="count(*)",
        n_batches="count(DISTINCT batch_id)",
        n_indexes="count(DISTINCT site_index)",
        n_readings="count(DISTINCT reading)",
    )
    return (
        records.join(duplicate_hashes, "grain_hash", "left_semi")
        .groupBy(*PLANNED_GRAIN)
        .agg(*aggregates)
        .filter("n_records > 1")
        .selectExpr("*", "n_readings > 1 AS conflicting")
    )


def layer_reconciliation(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count each batch's raw records by outcome: hidden (not loaded), quarantined, test, superseded or current."""
    outcome_expr = (
        "CASE WHEN is_unreadable THEN 'quarantined'"
        f" WHEN {is_in('file_name', TEST_FILES)} THEN 'test' ELSE 'current' END"
    )
    key_exprs = (
        f"{CORE_FIELDS[name].convert(f'{name}_text')} AS {name}"
        for name in MEASUREMENT_KEY
    )
    # Give quarantined and test records a unique key so that deduplication keeps them all.
    candidates = (
        silver.field_texts(records, ledger)
        .selectExpr(*VERSION_ORDER, *key_exprs, f"{outcome_expr} AS fate")
        .selectExpr("*", f"IF(fate = 'current', NULL, {silver.RECORD_ID}) AS apart")
    )
    outcome_counts = {
        f"n_{name}": f"count_if(fate = '{name}')"
        for name in ("quarantined", "test", "current")
    }
    deduplicated = latest(candidates, [*MEASUREMENT_KEY, "apart"], VERSION_ORDER)
    return (
        ledger.select("batch_id", "status")
        .join(
            records.groupBy("batch_id").agg(*named(n_raw="count(*)")),
            "batch_id",
            "full",
        )
        .join(
            deduplicated.groupBy("batch_id").agg(*named(**outcome_counts)),
            "batch_id",
            "left",
        )
        .fillna(0, ["n_raw", *outcome_counts])
        .selectExpr("*", "IF(status = 'loaded', 0, n_raw) AS n_hidden")
        .selectExpr(
            "batch_id",
            "status",
            "n_raw",
            "n_hidden",
            "n_quarantined",
            "n_test",
            "n_raw - n_hidden - n_quarantined - n_test - n_current AS n_superseded",
            "n_current",
        )
    )


def request_completeness(requests: DataFrame, measurements: DataFrame) -> DataFrame:
    """Count, per request and site, the days requested, delivered by that request, and available in gold.

    ``measurements`` must include the batch's ``request_id``. All versions of a measurement share
    a site and date, so the days available in gold can be derived without deduplicating.
    """
    requested_sites = requests.filter("period_from <= period_to").selectExpr(
        "request_id",
        "explode(array_distinct(array_compact(site_ids))) AS site_id",
        f"date({to_local_time('period_from')}) AS first_day",
        f"date({to_local_time('period_to')}) AS last_day",
    )
    coverage = checkpoint(
        measurements.groupBy("request_id", "site_id", "measure_date").agg(
            *named(in_gold=f"max(NOT {is_in('file_name', TEST_FILES)})")
        )
    )

    def aggregate_dates(df: DataFrame, alias: str, *group_by: str) -> DataFrame:
        return df.groupBy(*group_by).agg(*named(**{alias: "collect_set(measure_date)"}))

    def count_days_in_range(column: str) -> str:
        days_in_range = f"filter({column}, day -> day >= first_day AND day <= last_day)"
        return f"bigint(coalesce(array_size({days_in_range}), 0)) AS days_{column}"

    return (
        requested_sites.join(
            aggregate_dates(coverage.filter("in_gold"), "available", "site_id"),
            "site_id",
            "left",
        )
        .join(
            aggregate_dates(coverage, "delivered", "request_id", "site_id"),
            ["request_id", "site_id"],
            "left",
        )
        .selectExpr(
            "request_id",
            "site_id",
            "datediff(last_day, first_day) + 1L AS days_ordered",
            *map(count_days_in_range, ("delivered", "available")),
        )
        .selectExpr("*", "days_delivered = days_ordered AS fulfilled")
    )


def audit_sample(
    facts: DataFrame, records: DataFrame, rows_per_stratum: int = 5
) -> DataFrame:
    """Sample facts, stratified by date and quality status, and join each to its raw payload.

    Record IDs are hashes, so taking the smallest gives a deterministic pseudorandom sample.
    """
    stratum_key = ["measure_date", "quality_status"]
    output_columns = ["object_key", "source_row_number", "site_id", "flow", "speed"]
    population = checkpoint(
        facts.select("record_id", "batch_id", *stratum_key, *output_columns)
    )
    sizes = population.groupBy(*stratum_key).agg(*named(stratum_size="count(*)"))
    sample = checkpoint(
        join_null_safe(
            top_n_per_group(population, stratum_key, ["record_id"], rows_per_stratum),
            sizes,
            stratum_key,
        )
    )
    return records.join(
        broadcast_if_small(sample), ["batch_id", "source_row_number"]
    ).select("record_id", *stratum_key, "stratum_size", *output_columns, "payload")
