"""Gold tables maintained from a stream of raw records, checked against a static ledger."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewise.functions.clock import hours_between, month_start
from lanewise.functions.expressions import named
from lanewise.models import gold, silver
from lanewise.models.fields import SERIES_KEY, VERSION_ORDER
from lanewise.operators.joins import fits_broadcast
from lanewise.operators.lineage import checkpoint
from lanewise.operators.ranking import latest
from lanewise.plans.incremental import build_fact_versions, merge_facts, refresh_daily
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.increments import start


def stream_facts(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    *,
    daily_tables: Collection[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into the fact table and recompute the affected dates in ``daily_tables``.

    The fact table is the stream's only state.
    """

    def upsert_facts(micro_batch_df: DataFrame, epoch_id: int) -> None:
        measurements_df = silver.measurements(
            micro_batch_df, filter_ledger_to_micro_batch(micro_batch_df, ledger)
        )
        merge_facts(
            warehouse.facts,
            build_fact_versions(warehouse, measurements_df, epoch_id + 1),
        )
        refresh_daily(warehouse, daily_tables)

    sink_tables = [warehouse.facts, *map(warehouse.gold_table, daily_tables)]
    return start(warehouse, "facts", records, upsert_facts, sink_tables, every)


def filter_ledger_to_micro_batch(
    micro_batch_df: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Filter a large ledger to the micro-batch's batch IDs, so it may be broadcast to avoid a shuffle."""
    if fits_broadcast(ledger):
        return ledger
    return checkpoint(
        ledger.join(
            micro_batch_df.select("batch_id").distinct(), "batch_id", "left_semi"
        )
    )


def stream_latest_readings(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    *,
    silent_after_hours: float = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each series' latest full hour of total traffic and its lag behind the network's latest hour."""
    order_columns = ["period_start", *VERSION_ORDER]
    columns = [
        *SERIES_KEY,
        *order_columns,
        "record_id",
        "flow",
        "speed",
        "quality_status",
    ]
    table = warehouse.latest_readings

    def update_latest_readings(micro_batch_df: DataFrame, epoch_id: int) -> None:
        fact_versions_df = gold.to_facts(
            gold.exclude_files(silver.measurements(micro_batch_df, ledger))
        )
        readings_df = gold.total_hours(fact_versions_df).select(*columns)
        if table.exists():
            readings_df = table.read().select(*columns).unionByName(readings_df)
        latest_df = checkpoint(latest(readings_df, SERIES_KEY, order_columns))
        lag_hours_expr = hours_between("period_start", "network_time")
        table.replace(
            latest_df.withColumn(
                "network_time", latest_df.selectExpr("max(period_start)").scalar()
            )
            .selectExpr(*columns, f"{lag_hours_expr} AS hours_behind")
            .selectExpr("*", f"hours_behind > {silent_after_hours} AS silent")
        )

    return start(
        warehouse, "latest_readings", records, update_latest_readings, [table], every
    )


def stream_error_alerts(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    *,
    min_records: int = 12,
    min_bad_percent: int = 25,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an alert for each site and 24-hour sliding window with too many faulty or empty records.

    The state store holds two counters per site and window, and Spark emits the windows updated
    by each micro-batch. An alert is deleted if later records bring it below the threshold.
    """
    window_counts_df = (
        silver.measurements(records, ledger)
        .filter("site_id IS NOT NULL AND period_start IS NOT NULL")
        .groupBy("site_id", F.window("period_start", "24 hours", "6 hours"))
        .agg(
            *named(
                n_records="count(*)",
                n_bad="count_if(quality_status IN ('data_error', 'no_measurement'))",
            )
        )
        .selectExpr(
            "site_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "n_records",
            "n_bad",
            "n_bad / n_records AS bad_share",
            f"{month_start('CAST(window.start AS date)')} AS month_start",
        )
    )
    alert_condition = (
        f"n_records >= {min_records} AND 100 * n_bad >= {min_bad_percent} * n_records"
    )

    def upsert_alerts(updates_df: DataFrame, epoch_id: int) -> None:
        warehouse.error_alerts.upsert(
            updates_df, ["site_id", "window_start"], keep=alert_condition
        )

    return start(
        warehouse,
        "error_alerts",
        window_counts_df,
        upsert_alerts,
        [warehouse.error_alerts],
        every,
        mode="update",
    )
