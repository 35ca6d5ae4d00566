"""Cast streamed records and assign a quality status as soon as their batch is marked as loaded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewise.models.fields import FIELD_MAP
from lanewise.models.silver import loaded_batches, measurements
from lanewise.models.staging import left_out_records
from lanewise.operators.joins import BatchSet, join_batches
from lanewise.operators.lineage import checkpoint
from lanewise.operators.ranking import latest
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.increments import start


def stream_measurements(
    warehouse: Warehouse,
    records: DataFrame,
    ledger: DataFrame,
    *,
    field_map: Mapping[str, str] = FIELD_MAP,
    every: str | None = None,
) -> StreamingQuery:
    """Append to silver from a stream of raw records and a stream of ledger rows.

    A stream-stream join would keep every record in state indefinitely and skew a large batch into
    one partition. Instead, only records that arrive before their ledger row are buffered, in a table.
    This stream is an alternative to ``refresh_silver``; a warehouse uses one or the other.
    """
    combined_df = records.selectExpr("struct(*) AS record").unionByName(
        loaded_batches(ledger).selectExpr("struct(*) AS batch"),
        allowMissingColumns=True,
    )

    def split_and_process(micro_batch_df: DataFrame, epoch_id: int) -> None:
        process_micro_batch(
            warehouse,
            micro_batch_df.filter("record IS NOT NULL").select("record.*"),
            micro_batch_df.filter("batch IS NOT NULL").select("batch.*"),
            f"increment-{epoch_id}",
            field_map,
        )

    sink_tables = [
        warehouse.measurements,
        warehouse.quarantine,
        warehouse.released_batches,
        warehouse.waiting_records,
    ]
    return start(
        warehouse, "measurements", combined_df, split_and_process, sink_tables, every
    )


def process_micro_batch(
    warehouse: Warehouse,
    records: DataFrame,
    batches: DataFrame,
    part_name: str,
    field_map: Mapping[str, str] = FIELD_MAP,
) -> None:
    """Process one micro-batch of records and loaded batches idempotently.

    All output is appended under ``part_name``. Pending records are written last and mark the micro-batch
    as committed; retrying an uncommitted one overwrites its partial output. Pending records are
    written once, and only those of newly released batches are read back.
    """
    pending_table = warehouse.waiting_records
    released_table = warehouse.released_batches
    if part_name in pending_table.version().parts:
        return
    prior_batches_df = released_table.read(
        released_table.version().without([part_name])
    )
    new_batches_df = latest(batches, ["batch_id"], ["updated_at"]).join(
        prior_batches_df, "batch_id", "left_anti"
    )
    released_table.append(new_batches_df, part_name)

    new_batches_df = released_table.read([part_name])
    batch_ids_df = records.select("batch_id").distinct()
    ledger_df = checkpoint(
        prior_batches_df.join(batch_ids_df, "batch_id", "left_semi").unionByName(
            new_batches_df
        )
    )
    ready_batches = BatchSet(ledger_df)
    ready_records_df = ready_batches.only(records).unionByName(
        BatchSet(new_batches_df).only(pending_table.read())
    )
    warehouse.measurements.append(
        measurements(ready_records_df, ledger_df, field_map), part_name
    )
    appended_df = warehouse.measurements.read([part_name])
    warehouse.quarantine.append(
        left_out_records(ready_records_df, ledger_df, appended_df, field_map), part_name
    )
    pending_table.append(ready_batches.others(records), part_name)


def get_pending_records(warehouse: Warehouse) -> DataFrame:
    """Return the records whose batch has not been released yet."""
    released_ids_df = warehouse.released_batches.read().select("batch_id")
    return join_batches(warehouse.waiting_records.read(), released_ids_df, "left_anti")


def prune_pending_records(warehouse: Warehouse) -> None:
    """Remove released records from the pending table, unless a micro-batch is still in progress."""
    pending_table = warehouse.waiting_records
    last_committed, last_started = (
        list(table.version().parts)[-1:]
        for table in (pending_table, warehouse.released_batches)
    )
    if len(pending_table.version().parts) > 1 and last_committed == last_started:
        pending_table.replace(get_pending_records(warehouse), *last_committed)
