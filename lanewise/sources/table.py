"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place loses rows when a job fails midway, and a job cannot read the table
it is overwriting. Instead, Spark writes every change to a new directory, and a small version
manifest then lists the directories that make up the table::

    data/write=w1f3/measure_date=2025-01-06/part-0.parquet
    data/write=w9c2/measure_date=2025-01-07/part-0.parquet
    versions/0000000002.json

Readers never see a partial write. A table supports one writer at a time. A run may delete the
directories it created; those from earlier runs are only listed, never deleted.
"""

import json
import logging
import math
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.joins import estimated_bytes
from lanewise.operators.lineage import checkpoint, checkpoint_with_metrics
from lanewise.operators.upsert import (
    SchemaDiff,
    diff_schemas,
    conform_to_schema,
    upsert,
)
from lanewise.session import run_concurrently
from lanewise.sources.folder import Folder, zstd_writer

log = logging.getLogger(__name__)

NULL_DATE = "__HIVE_DEFAULT_PARTITION__"
TARGET_FILE_BYTES = 128 * 1024 * 1024
SMALL_BYTES = 16 * 1024 * 1024
MAX_SMALL_FILES_PER_PART = 8
BUCKETS_SETTING = "spark.lanewise.siteBuckets"

_WRITE_ID_PATTERN = r"/write=(\w+)"
_COMPACTION_MARKER = "c"

# Table path -> write directory created by this run -> its remaining part directories.
_created_in_this_run: dict[str, dict[str, set[str]]] = defaultdict(dict)


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, the directory of each part, and commit metadata (``notes``)."""

    number: int = 0
    schema: dict | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    n_buckets: int = 1

    def named(self, names: Collection[str]) -> dict[str, str]:
        """Return the directories of the given parts. A date matches all of its buckets."""
        return {
            part: folder
            for part, folder in self.parts.items()
            if part in names or date_of(part) in names
        }

    def without(self, names: Collection[str]) -> dict[str, str]:
        """Return the directories of all parts except the given ones."""
        excluded = self.named(names)
        return {
            part: folder for part, folder in self.parts.items() if part not in excluded
        }


class Table:
    """A table made of named parts that can be overwritten independently.

    With ``partition_by``, a date column, each date partition is a part named by its ISO date. With
    ``bucket_by`` as well, each date is hash-bucketed on that column into one part per bucket. The
    bucket count is the value of ``spark.lanewise.siteBuckets`` at the last full overwrite. In an
    unpartitioned table, each write is a part. A table with a ``schema`` reads as empty until written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        partition_by: str | None = None,
        bucket_by: str | None = None,
        sort_by: Sequence[str] = (),
        schema: str | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self._bucket_by = bucket_by
        self._sort_by = sort_by
        self._declared = schema
        self._folder = Folder(spark, path)
        self._last_written = Version()

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default. Version 0 precedes the first write."""
        if number is None:
            number = self._newest_number()
        cached = self._last_written if number else Version()
        if cached.number == number:
            return cached
        return Version(**json.loads(self._folder.read_text(_version_file(number))))

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def read(
        self, parts: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or some parts at the current or given version. Later writes don't affect the result."""
        return self._scan(self.version(version), parts)

    def read_all_files(self) -> DataFrame:
        """Read every data file in the table directory, current or not, adding its path as ``file``."""
        schema = self._schema(self.version())
        df = self.spark.read.schema(schema).parquet(f"{self._folder.path}/data")
        return df.selectExpr(*schema.names, "_metadata.file_path AS file")

    def location(self) -> dict:
        """Return the current ``folders`` and the ``base_path`` for partition discovery."""
        base_path = f"{self._folder.path}/data" if self.partition_by else None
        return {"folders": list(self.version().parts.values()), "base_path": base_path}

    def fits(self, schema: StructType) -> bool:
        """Return whether ``schema`` is compatible with the stored schema."""
        current = self.version()
        return not (current.number and diff_schemas(self._schema(current), schema))

    def replace(
        self,
        df: DataFrame,
        name: str | None = None,
        *,
        is_grouped: bool = False,
        **notes,
    ) -> "Table":
        """Overwrite the table and return it. ``is_grouped`` skips the shuffle for data clustered by part."""
        base = self._rebucketed(self.version())
        self._publish(
            base, df.schema, self._write(base, df, name, is_grouped=is_grouped), notes
        )
        return self

    def append(self, df: DataFrame, name: str | None = None, **notes) -> None:
        """Append rows as one part. Reusing a ``name`` overwrites that part, so retries are idempotent."""
        self.replace_parts([name] if name else [], df, name, **notes)

    def replace_parts(
        self,
        parts: Collection[str],
        df: DataFrame,
        name: str | None = None,
        *,
        is_grouped: bool = False,
        **notes,
    ) -> None:
        """Overwrite the given parts with ``df``, leaving the files of all other parts untouched."""
        base = self._base()
        retained_parts = base.without(parts)
        if retained_parts and not self.fits(df.schema):
            raise ValueError(
                f"The rows don't fit {self._folder.path}; call sync_columns first."
            )
        new_parts = self._write(base, df, name, is_grouped=is_grouped)
        if conflicts := sorted(retained_parts.keys() & new_parts.keys()):
            raise ValueError(
                f"The rows belong to parts that are not being replaced: {conflicts}"
            )
        self._publish(base, df.schema, retained_parts | new_parts, notes)

    def drop_parts(self, parts: Collection[str]) -> None:
        """Drop the given parts if they exist."""
        base = self.version()
        retained_parts = base.without(parts)
        if retained_parts != base.parts:
            self._publish(base, self._schema(base), retained_parts, base.notes)

    def attach(self, path: str) -> None:
        """Register existing Parquet data as a part, without copying or modifying it."""
        base = self.version()
        location = Folder(self.spark, path).path
        self._publish(
            base, self._schema(base), base.parts | {location: location}, base.notes
        )

    def sync_columns(self, schema: StructType) -> SchemaDiff:
        """Evolve the table to ``schema``. Existing rows are cast or null-filled, not recomputed."""
        current = self.version()
        schema_diff = diff_schemas(
            self._schema(current) if current.number else schema, schema
        )
        if schema_diff:
            self.replace_parts(
                current.parts,
                conform_to_schema(self._scan(current), schema),
                **current.notes,
            )
        return schema_diff

    def upsert(
        self,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        keep: str = "true",
        change: str | None = None,
    ) -> None:
        """Update rows with a matching key and insert the rest, evolving the schema to match the updates.

        In a partitioned table the key must determine the date, and only the affected partitions are
        rewritten. Rows in them that fail ``keep`` are deleted. ``change`` is passed to the ``upsert`` operator.
        """
        updates_df, parts = self.locate(updates_df)
        existing_df = self.read(parts) if self.exists() else updates_df.limit(0)
        merged_df = upsert(existing_df, updates_df, key_columns, change).filter(keep)
        if self.version().parts.keys() - parts:
            self.sync_columns(merged_df.schema)
        self.replace_parts(parts, merged_df)

    def locate(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Checkpoint ``df`` and return it with the parts that may contain its keys."""
        if not self.partition_by:
            return checkpoint(df), set(self.version().parts)
        df, metrics = checkpoint_with_metrics(
            df, parts=f"collect_set({self._part_name()})"
        )
        return df, set(metrics["parts"])

    def parts_for(self, df: DataFrame) -> set[str]:
        """Return the same parts as ``locate`` without checkpointing, for data that is cheap to re-read."""
        if not self.partition_by:
            return set(self.version().parts)
        return {row[0] for row in df.selectExpr(self._part_name()).distinct().collect()}

    def grouped(self, df: DataFrame, whole: bool = False) -> DataFrame:
        """Rebalance ``df`` by part, as a partial overwrite would, or a full one if ``whole`` is set."""
        partition_exprs = self._folder_columns(
            self._rebucketed(self.version()) if whole else self._base()
        )
        return (
            _with_columns(df, partition_exprs)
            .hint("rebalance", *partition_exprs)
            .select(*df.columns)
        )

    def worth_regrouping(self, parts: Collection[str]) -> bool:
        """Return whether a rewrite should shuffle these parts because they are tiny or have many small files."""
        existing_df = self.read(parts)
        n_bytes = estimated_bytes(existing_df)
        max_files = (
            MAX_SMALL_FILES_PER_PART * len(self.version().named(parts))
            + n_bytes / TARGET_FILE_BYTES
        )
        return n_bytes < SMALL_BYTES or len(existing_df.inputFiles()) > max_files

    def parts_holding(self, filter_fn: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Return the parts of every write that contains a row selected by ``filter_fn``."""
        current = self.version()
        write_id_expr = (
            f"regexp_extract(_metadata.file_path, r'{_WRITE_ID_PATTERN}') AS _write"
        )
        write_ids_df = (
            filter_fn(self._scan(current, None, write_id_expr))
            .select("_write")
            .distinct()
        )
        write_ids = {row[0] for row in write_ids_df.collect()}
        return {
            part
            for part, folder in current.parts.items()
            if _parse_write_id(folder) in write_ids
        }

    def changed_parts(self, since: int) -> set[str]:
        """Return the parts added, replaced or dropped after version ``since``."""
        old_parts = self.version(since).parts
        new_parts = self.version().parts
        return {
            part
            for part in old_parts | new_parts
            if old_parts.get(part) != new_parts.get(part)
        }

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact small files into files of about ``target_bytes``. Running it again is a no-op.

        In an unpartitioned table, small parts are merged. The latest part keeps its name and
        position, since a restarted job may still overwrite it.
        """
        base = self.version()
        usage = {
            part: self._folder.usage(folder) for part, folder in base.parts.items()
        }
        if self.partition_by:
            uncompacted = (
                part
                for part, folder in base.parts.items()
                if not _parse_write_id(folder).startswith(_COMPACTION_MARKER)
            )
            target_counts = {
                part: math.ceil(usage[part][0] / target_bytes) for part in uncompacted
            }
            to_compact = {
                part: n_files
                for part, n_files in target_counts.items()
                if usage[part][1] > n_files
            }
            compacted = self._join_files(base, to_compact) if to_compact else {}
        else:
            to_compact = {
                part for part in list(usage)[:-1] if usage[part][0] < target_bytes / 2
            }
            n_files = math.ceil(
                sum(usage[part][0] for part in to_compact) / target_bytes
            )
            compacted = (
                self._write(base, self._scan(base, to_compact), None, n_files)
                if len(to_compact) > 1
                else {}
            )
        if compacted:
            self._publish(
                base,
                self._schema(base),
                compacted | base.without(to_compact),
                base.notes,
            )

    def superseded_folders(
        self, history: int = 0, pinned: Collection[str] = ()
    ) -> list[str]:
        """List unpinned data directories not referenced by the current or previous ``history`` versions."""
        referenced = self._needed(history, pinned)
        folder_by_write_id = {_parse_write_id(folder): folder for folder in referenced}
        unreferenced = []
        for path in self._folder.paths("data/write=*"):
            depth = (
                folder_by_write_id.get(_parse_write_id(path), path)
                .removeprefix(path)
                .count("/")
            )
            unreferenced += (
                set(
                    self._folder.paths(
                        f"data/write={_parse_write_id(path)}{'/*=*' * depth}"
                    )
                )
                - referenced
            )
        return sorted(unreferenced)

    def free_superseded(self, history: int = 0, pinned: Collection[str] = ()) -> None:
        """Delete superseded directories and aborted writes, but only those created by this run."""
        created = _created_in_this_run[self._folder.path]
        referenced = self._needed(history, pinned) if created else set()
        for write_path, folders in list(created.items()):
            if folders.isdisjoint(referenced):
                self._folder.remove(write_path)
                del created[write_path]
                continue
            for folder in folders - referenced:
                self._folder.remove(folder)
            folders &= referenced

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no listing is needed."""
        number, step = self._last_written.number, 1
        while step:
            found = self._folder.has(_version_file(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        return number

    def _needed(self, history: int, pinned: Collection[str]) -> set[str]:
        latest_number = self.version().number
        versions = map(
            self.version,
            range(max(latest_number - max(history, 0), 0), latest_number + 1),
        )
        return {
            *pinned,
            *(folder for version in versions for folder in version.parts.values()),
        }

    def _rebucketed(self, version: Version) -> Version:
        configured_buckets = (
            self.spark.conf.get(BUCKETS_SETTING, None) if self._bucket_by else None
        )
        return Version(
            version.number, n_buckets=int(configured_buckets or version.n_buckets)
        )

    def _base(self) -> Version:
        current = self.version()
        return current if current.number else self._rebucketed(current)

    def _folder_columns(self, version: Version) -> dict[str, str]:
        """Map each partition column to its SQL expression."""
        partition_exprs = (
            {self.partition_by: self.partition_by} if self.partition_by else {}
        )
        if version.n_buckets > 1:
            partition_exprs["bucket"] = (
                f"pmod(xxhash64({self._bucket_by}), {version.n_buckets})"
            )
        return partition_exprs

    def _part_name(self) -> str:
        date_expr, *bucket_exprs = self._folder_columns(self._base()).values()
        concat_args = ", ".join(
            [f"coalesce(string({date_expr}), '{NULL_DATE}')", *bucket_exprs]
        )
        return f"concat_ws('/', {concat_args})"

    def _schema(self, version: Version) -> StructType:
        if version.schema:
            return StructType.fromJson(version.schema)
        if self._declared:
            return StructType.fromDDL(self._declared)
        raise FileNotFoundError(f"No table has been written to {self._folder.path}.")

    def _scan(
        self, version: Version, parts: Collection[str] | None = None, *extra_exprs: str
    ) -> DataFrame:
        schema = self._schema(version)
        folders = (version.parts if parts is None else version.named(parts)).values()
        reader = self.spark.read.schema(schema)
        if self.partition_by and folders:
            reader = reader.option("basePath", f"{self._folder.path}/data")
        df = reader.parquet(*folders).selectExpr(
            *(f"`{name}`" for name in schema.names), *extra_exprs
        )
        return df if folders else df.limit(0)

    def _new_write(self, is_compacted: bool) -> tuple[str, str, set[str]]:
        """Register a new write and return its ID, its path and the set that tracks its part directories."""
        write_id = f"{_COMPACTION_MARKER if is_compacted else 'w'}{uuid.uuid4().hex}"
        path = f"{self._folder.path}/data/write={write_id}"
        return (
            write_id,
            path,
            _created_in_this_run[self._folder.path].setdefault(path, set()),
        )

    def _join_files(
        self, base: Version, target_counts: dict[str, int]
    ) -> dict[str, str]:
        """Coalesce each date part to its target file count. Running one job per part avoids a shuffle."""
        _, path, created = self._new_write(is_compacted=True)
        schema = StructType(
            [
                column
                for column in self._schema(base)
                if column.name != self.partition_by
            ]
        )
        depth = len(self._folder_columns(base))
        folders = {
            part: "/".join([path, *base.parts[part].split("/")[-depth:]])
            for part in sorted(target_counts)
        }
        created.update(folders.values())

        def compact_part(part: str) -> None:
            df = (
                self.spark.read.schema(schema)
                .parquet(base.parts[part])
                .coalesce(target_counts[part])
            )
            zstd_writer(
                df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
            ).parquet(folders[part])

        jobs = (partial(compact_part, part) for part in folders)
        run_concurrently(
            self.spark, *jobs, at_once=2 * self.spark.sparkContext.defaultParallelism
        )
        return folders

    def _write(
        self,
        base: Version,
        df: DataFrame,
        name: str | None,
        n_files: int = 0,
        is_grouped: bool = False,
    ) -> dict[str, str]:
        write_id, path, created = self._new_write(is_compacted=n_files > 0)
        columns = self._folder_columns(base)
        if not columns:
            zstd_writer(df.repartition(n_files) if n_files else df).parquet(path)
            created.add(path)
            return {name or write_id: path}
        df = _with_columns(df, columns)
        # Rebalancing writes a small date partition as one file and splits a large one across tasks.
        clustered_df = df if is_grouped else df.hint("rebalance", *columns)
        zstd_writer(
            clustered_df.sortWithinPartitions(*columns, *self._sort_by)
        ).partitionBy(*columns).parquet(path)
        created.update(
            self._folder.paths(f"data/write={write_id}{'/*=*' * len(columns)}")
        )
        return {
            re.sub(r"\w+=", "", folder.removeprefix(f"{path}/")): folder
            for folder in sorted(created)
        }

    def _publish(
        self, base: Version, schema: StructType, parts: dict, notes: dict
    ) -> None:
        version = Version(
            base.number + 1, schema.jsonValue(), parts, notes, base.n_buckets
        )
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._last_written = version
        n_new = len(parts.items() - base.parts.items())
        log.info(
            "%s: version %d, %d of %d parts new",
            self._folder.path,
            version.number,
            n_new,
            len(parts),
        )


def date_of(part: str) -> str:
    """Return the date from a part name, without the bucket suffix."""
    return part.partition("/")[0]


def in_date_partitions(column: str, parts: Collection[str]) -> str:
    """Build a SQL predicate for whether ``column`` is in the given date partitions. It never yields null."""
    dates = set(map(date_of, parts))
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {NULL_DATE}))
    in_predicate = f"{column} IN ({date_literals})" if date_literals else "false"
    if NULL_DATE in dates:
        return f"({column} IS NULL OR {in_predicate})"
    return f"({column} IS NOT NULL AND {in_predicate})"


def _with_columns(df: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {column: F.expr(sql) for column, sql in column_exprs.items() if column != sql}
    )


def _version_file(number: int) -> str:
    return f"versions/{number:010}.json"


def _parse_write_id(folder: str) -> str:
    match = re.search(_WRITE_ID_PATTERN, folder)
    return match[1] if match else ""
