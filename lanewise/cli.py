"""The command line. It exits with 1 if a file was rejected or a data test failed."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lanewise.functions.expressions import is_in
from lanewise.ingest.ledger import RequestDefaults, batch_audit
from lanewise.ingest.loader import LoadReport, ingest_folder, ingest_named
from lanewise.ingest.retention import archive_batches
from lanewise.jobs import discover_jobs
from lanewise.metrics.catalog import METRIC_SETS, InvalidRequest
from lanewise.metrics.explore import DASHBOARD_ROWS, explore
from lanewise.models.fields import FIELD_MAP, TEST_FILES
from lanewise.models.silver import UnreadableText
from lanewise.operators.lineage import checkpoint
from lanewise.plans.backup import DamagedBackup, back_up, restore
from lanewise.plans.build import (
    BuildOptions,
    BuildReport,
    build,
    load_and_build,
    publish_views,
)
from lanewise.plans.editions import publish
from lanewise.plans.maintenance import maintain
from lanewise.plans.recovery import recover
from lanewise.plans.repair import backfill, withdraw_batches
from lanewise.quality.rules import raw_key_report
from lanewise.session import build_session
from lanewise.sources import schemas
from lanewise.sources.dataset import Dataset
from lanewise.sources.table import TARGET_FILE_BYTES
from lanewise.sources.warehouse import Warehouse
from lanewise.streaming.bronze import stream_exports, watch_folder
from lanewise.streaming.increments import file_stream
from lanewise.streaming.silver import prune_pending_records


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lanewise").setLevel(logging.INFO)
    try:
        return args.command(spark or build_session(), args) or 0
    except InvalidRequest as problem:
        parser.error(str(problem))
    except (
        UnreadableText,
        DamagedBackup,
        FileNotFoundError,
        FileExistsError,
    ) as problem:
        parser.exit(1, f"{problem}\n")


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Start a warehouse from an existing ledger and raw records, without copying them."""
    Warehouse(spark, args.warehouse).adopt(Dataset(spark, args.dataset))


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Load the exports in a landing folder or object store: all, or those named."""
    warehouse = Warehouse(spark, args.warehouse)
    loading = _get_load_options(spark, args)
    if args.object_keys:
        return _print_load_report(
            ingest_named(warehouse, args.landing, args.object_keys, **loading)
        )
    return _print_load_report(ingest_folder(warehouse, args.landing, **loading))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Load exports as they land."""
    warehouse = Warehouse(spark, args.warehouse)
    loading = _get_load_options(spark, args)
    if args.notices:
        notices = file_stream(spark, args.notices, schemas.UPLOADS)
        stream_exports(
            warehouse, args.landing, notices, every=args.every, **loading
        ).awaitTermination()
    else:
        watch_folder(
            warehouse, args.landing, every=args.every, **loading
        ).awaitTermination()


def _build(spark: SparkSession, args: Namespace) -> int:
    """Bring silver and gold up to date, and test them."""
    warehouse = Warehouse(spark, args.warehouse)
    records = warehouse.records.read()
    ledger = warehouse.ledger.read()
    return _print_build_report(
        build(warehouse, records, ledger, _get_build_options(args))
    )


def _run(spark: SparkSession, args: Namespace) -> int:
    """Ingest and then build."""
    loaded, built = load_and_build(
        Warehouse(spark, args.warehouse),
        args.landing,
        _get_build_options(args),
        **_get_load_options(spark, args),
    )
    return max(_print_load_report(loaded), _print_build_report(built))


def _recover(spark: SparkSession, args: Namespace) -> int:
    """Set aside the batches that block a build, and build again."""
    recovery = recover(Warehouse(spark, args.warehouse), _get_build_options(args))
    _write_or_show(recovery.batches.filter("reason IS NOT NULL"), args)
    return _print_build_report(recovery.build)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Bring all layers up to date and publish them as a new edition."""
    field_map = FIELD_MAP | dict(args.header)
    print(
        f"Edition {publish(Warehouse(spark, args.warehouse), field_map, args.excluded_files)}"
    )


def _backup(spark: SparkSession, args: Namespace) -> None:
    """Copy all tables to a new folder, with a manifest."""
    back_up(Warehouse(spark, args.warehouse), args.backup)


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Verify a backup and restore it to an empty location."""
    restore(spark, args.backup, args.warehouse)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a date range of gold from silver."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill(
        warehouse,
        warehouse.measurements.read(),
        args.first,
        args.last,
        args.excluded_files,
    )


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take batches out of gold and restore what they had replaced."""
    warehouse = Warehouse(spark, args.warehouse)
    faulty = warehouse.ledger.read().filter(is_in("batch_id", args.batch_ids))
    changes = withdraw_batches(
        warehouse, warehouse.measurements.read(), faulty, args.excluded_files
    )
    _write_or_show(changes, args)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the raw records of old batches that supply no fact."""
    warehouse = Warehouse(spark, args.warehouse)
    plan = archive_batches(
        warehouse, warehouse.facts.read(), args.days, warehouse.gold_batches.read()
    )
    _write_or_show(plan.filter("action = 'archive'"), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Join small files, and list the folders that nothing uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    prune_pending_records(warehouse)
    for table in warehouse.tables().values():
        for folder in maintain(warehouse, table, args.file_bytes, args.history):
            print(folder)


def _keys(spark: SparkSession, args: Namespace) -> int:
    """List the batches whose raw records have repeated or missing row numbers."""
    warehouse = Warehouse(spark, args.warehouse)
    unsound = checkpoint(
        raw_key_report(warehouse.records.read(), warehouse.ledger.read()).filter(
            "NOT sound"
        )
    )
    _write_or_show(unsound, args)
    return int(not unsound.isEmpty())


def _audit(spark: SparkSession, args: Namespace) -> None:
    """List the batches, newest first, with the records stored for each."""
    warehouse = Warehouse(spark, args.warehouse)
    batches = batch_audit(warehouse.ledger.read(), warehouse.records.read())
    _write_or_show(batches.orderBy("position"), args)


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Answer a request for metrics of a gold table."""
    rows = Warehouse(spark, args.warehouse).gold_table(args.table).read()
    limit = DASHBOARD_ROWS if args.limit is None and not args.output else args.limit
    answer = explore(
        rows, args.table, args.metrics, args.by, args.where, args.sort, limit
    )
    _write_or_show(answer.orderBy("position"), args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the warehouse's views, such as gold_daily_total."""
    publish_views(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job over a folder of source tables."""
    _write_or_show(discover_jobs()[args.name](spark, args.dataset), args)


def _get_load_options(spark: SparkSession, args: Namespace) -> dict:
    tables = {"uploads": schemas.UPLOADS, "requests": schemas.REQUESTS}
    return {
        "delimiter": args.delimiter,
        "defaults": RequestDefaults(
            *(getattr(args, field.name) for field in fields(RequestDefaults))
        ),
        **{
            name: spark.read.schema(schema).parquet(path)
            for name, schema in tables.items()
            if (path := getattr(args, name, None))
        },
    }


def _get_build_options(args: Namespace) -> BuildOptions:
    return BuildOptions(
        gate=not args.no_gate,
        full_refresh=args.full_refresh,
        strict=args.strict,
        field_map=FIELD_MAP | dict(args.header),
        excluded_files=args.excluded_files,
    )


def _print_load_report(report: LoadReport) -> int:
    print(f"Files: {report}")
    if not report.succeeded:
        report.rejected.select("object_key", "outcome", "error").show(truncate=False)
    return int(not report.succeeded)


def _print_build_report(report: BuildReport) -> int:
    report.models.show(truncate=False)
    if not report.succeeded:
        report.tests.filter("NOT passed").show(50, truncate=False)
    return int(not report.succeeded)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lanewise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler, *groups) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        sub = commands.add_parser(
            handler.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(command=handler)
        for add_arguments in groups:
            add_arguments(sub)
        return sub

    command(_adopt, _warehouse_argument, _dataset_argument)
    command(_build, _warehouse_argument, _build_arguments)
    command(
        _run, _warehouse_argument, _load_arguments, _uploads_argument, _build_arguments
    )
    command(_recover, _warehouse_argument, _build_arguments, _output_arguments)
    command(_publish, _warehouse_argument, _model_arguments)
    command(_backup, _warehouse_argument, _backup_argument)
    command(_restore, _warehouse_argument, _backup_argument)
    command(_keys, _warehouse_argument, _output_arguments)
    command(_audit, _warehouse_argument, _output_arguments)
    command(_explore, _warehouse_argument, _explore_arguments, _output_arguments)

    sub = command(_ingest, _warehouse_argument, _load_arguments, _uploads_argument)
    sub.add_argument(
        "--object-keys", nargs="+", help="load only these files, without any listing"
    )

    sub = command(_compact, _warehouse_argument)
    sub.add_argument("--file-bytes", type=int, default=TARGET_FILE_BYTES)
    sub.add_argument(
        "--history",
        type=int,
        default=0,
        help="how many earlier versions count as in use",
    )

    sub = command(_watch, _warehouse_argument, _load_arguments)
    sub.add_argument("--notices", help="folder in which Parquet upload notices arrive")
    sub.add_argument(
        "--every", help="such as '1 minute'; without it, stop when all is loaded"
    )

    sub = command(_backfill, _warehouse_argument, _excluded_argument)
    sub.add_argument("first", type=date.fromisoformat)
    sub.add_argument("last", type=date.fromisoformat)

    sub = command(_withdraw, _warehouse_argument, _excluded_argument, _output_arguments)
    sub.add_argument("batch_ids", nargs="+")

    sub = command(_archive, _warehouse_argument, _output_arguments)
    sub.add_argument("--days", type=int, default=30, help="how long batches stay live")

    sub = command(_sql, _warehouse_argument, _output_arguments)
    sub.add_argument("statement")

    sub = command(_query, _output_arguments)
    sub.add_argument(
        "name", choices=list(discover_jobs()), metavar="name", help="%(choices)s"
    )
    _dataset_argument(sub)
    return parser


def _warehouse_argument(sub: ArgumentParser) -> None:
    sub.add_argument("warehouse", help="root folder of the stored tables")


def _dataset_argument(sub: ArgumentParser) -> None:
    sub.add_argument("dataset", help="folder with the source tables")


def _backup_argument(sub: ArgumentParser) -> None:
    sub.add_argument("backup", help="folder of the backup")


def _uploads_argument(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--uploads", help="Parquet table with each file's delimiter, size and request"
    )


def _excluded_argument(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--excluded-files", nargs="*", default=TEST_FILES, help="kept out of gold"
    )


def _load_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("landing", help="folder or s3a:// prefix with the CSV exports")
    sub.add_argument("--delimiter", default=",")
    sub.add_argument("--requests", help="Parquet table of export requests")
    for field in fields(RequestDefaults):
        action = "store_true" if field.type is bool else "store"
        sub.add_argument(
            f"--{field.name.replace('_', '-')}", action=action, default=field.default
        )


def _build_arguments(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--full-refresh", action="store_true", help="rebuild all tables whole"
    )
    sub.add_argument(
        "--no-gate", action="store_true", help="let failed tests hold nothing back"
    )
    sub.add_argument("--strict", action="store_true", help="stop at unreadable text")
    _model_arguments(sub)


def _model_arguments(sub: ArgumentParser) -> None:
    sub.add_argument(
        "--header",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "FIELD"),
        help="a further header from which to fill a field",
    )
    _excluded_argument(sub)


def _explore_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("table", choices=list(METRIC_SETS))
    sub.add_argument("metrics", nargs="+")
    sub.add_argument("--by", nargs="+", default=[], help="dimensions")
    sub.add_argument("--where", action="append", default=[], help="a SQL condition")
    sub.add_argument(
        "--sort", action="append", default=[], help="--sort=-name for descending"
    )
    sub.add_argument(
        "--limit",
        type=int,
        help=f"without --output, at most {DASHBOARD_ROWS} by default",
    )


def _output_arguments(sub: ArgumentParser) -> None:
    sub.add_argument("--output", help="new folder for the whole result, as Parquet")
    sub.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
