"""Executor-side file operations: list folders, hash files, find split points and fetch byte ranges.

Spark's readers skip empty files and names that start with a dot or underscore, and cannot
split a file with quoted line breaks. These helpers cover those cases. Partitioning and
parsing are left to Spark.
"""

import hashlib
import re
import sys
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Callable, Iterator
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise.sources.stores import s3_options

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A Spark row must stay below 2 GiB and holds several copies of a record during parsing.
MAX_RECORD_BYTES = 256 * 1024 * 1024

_LINE_BREAK = re.compile(rb"[\r\n]")
_READ_BYTES = 1024 * 1024


class Store:
    """Executor-side access to a landing folder through a PyArrow file system."""

    def __init__(self, uri: str, s3_config: dict[str, str]):
        if uri.startswith("s3://"):
            self.system = fs.S3FileSystem(**s3_config)
            self.root = unquote(uri.removeprefix("s3://"))
        else:
            self.system, self.root = fs.FileSystem.from_uri(uri)

    def open(self, file: str) -> pa.NativeFile:
        """Open a file for reading without listing the folder."""
        return self.system.open_input_file(f"{self.root}/{file}")


def run_tasks(
    df: DataFrame,
    task: Callable[..., Iterator[tuple]],
    arg_columns: list[str],
    result_ddl: str,
    rows_per_batch: int = 1_000,
) -> DataFrame:
    """Call ``task(store, *args)`` on each row's ``arg_columns``, emitting a row per yielded tuple.

    Output rows contain the input columns plus those in ``result_ddl``. The store is opened from
    the row's ``landing`` URI. Credentials are passed in the task closure, never in rows.
    """
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType([*df.schema.toNullable(), *result_schema])
    types = to_arrow_schema(result_schema).types
    names = output_schema.names
    s3_config = s3_options(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uris = batch["landing"].to_pylist()
            stores = {uri: Store(uri, s3_config) for uri in set(uris)}
            indexed_args = enumerate(
                zip(
                    map(stores.get, uris),
                    *(batch[name].to_pylist() for name in arg_columns),
                )
            )
            results = (
                (row_index, *result)
                for row_index, args in indexed_args
                for result in task(*args)
            )
            while chunk := list(islice(results, rows_per_batch)):
                row_indices, *columns = zip(*chunk)
                arrays = [
                    *batch.take(list(row_indices)).columns,
                    *map(pa.array, columns, types),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(process_batches, output_schema)


def list_folder(
    store: Store, folder: str | None, stop_at: int | None
) -> Iterator[tuple]:
    """Traverse a folder breadth-first, yielding (subfolder, file, size, mtime) tuples.

    Once ``stop_at`` subfolders are queued, they are yielded for other tasks to list.
    """
    root, queue = f"{store.root}/", deque([folder])
    while queue and (stop_at is None or len(queue) < stop_at):
        for entry in store.system.get_file_info(
            fs.FileSelector((root + queue.popleft()).rstrip("/"))
        ):
            relative_path = entry.path[len(root) :]
            if entry.type == fs.FileType.Directory:
                queue.append(relative_path)
            elif entry.is_file:
                yield None, relative_path, entry.size, entry.mtime
    yield from ((subfolder, None, None, None) for subfolder in queue)


def write_file(store: Store, file: str, content: bytes) -> Iterator[tuple]:
    """Write one file; yields nothing."""
    path = f"{store.root}/{file}"
    store.system.create_dir(path.rpartition("/")[0])
    with store.system.open_output_stream(path, compression=None) as stream:
        stream.write(content)
    yield from ()


def checksum(store: Store, file: str) -> Iterator[tuple]:
    """Yield (SHA-256, size) using constant memory; (None, 0) if unreadable, (None, None) if missing."""
    digest = hashlib.sha256()
    try:
        with store.open(file) as stream:
            while chunk := stream.read(min(_READ_BYTES, stream.size())):
                digest.update(chunk)
            yield digest.hexdigest(), stream.tell()
    except (FileNotFoundError, NotADirectoryError):
        yield None, None
    except OSError:
        yield None, 0


def _find_next_line_start(stream: pa.NativeFile, position: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``position``, capped at ``limit``."""
    if position == 0:
        return len(BOM_UTF8) if stream.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
    for offset in range(position - 1, limit, _READ_BYTES):
        if match := _LINE_BREAK.search(
            stream.read_at(min(_READ_BYTES, limit - offset), offset)
        ):
            return offset + match.end()
    return limit


def trace_quotes(
    store: Store, file: str, delimiter: str, start: int, end: int
) -> Iterator[tuple]:
    """Track the CSV quote state across the lines that start in a byte range.

    The range may start outside or inside a quoted value. For each case, in that order, the
    yielded tuple holds the first record's offset (if any) and whether the range ends inside quotes.
    """
    try:
        with store.open(file) as stream:
            lines_start = _find_next_line_start(stream, start, end)
            lines_end = (
                _find_next_line_start(stream, end, max(stream.size(), end))
                if lines_start < end
                else lines_start
            )
            lines = (
                stream.read_at(lines_end - lines_start, lines_start)
                if lines_end - lines_start <= MAX_RECORD_BYTES
                else b""
            )
    except OSError:
        # The error is reported later, when the range is fetched.
        lines_start, lines_end, lines = start, end, b""
    if b'"' not in lines:
        yield lines_start if lines_start < lines_end else None, False, None, True
        return
    # A quote opens a value only at the start of a field; elsewhere it is a literal character.
    literal_quote_pattern = rb'(?<=[^\r\n])(?<!%s)"' % re.escape(delimiter.encode())
    quote_pattern = literal_quote_pattern + rb'|"(?:[^"]++|"")*+"'
    is_balanced = re.compile(rb'(?:[^"]++|%s)*+' % quote_pattern).fullmatch
    quoted_lines = b'"' + lines
    tail_match = re.match(rb'(?:[^"\r\n]++|%s)*+[\r\n]' % quote_pattern, quoted_lines)
    yield lines_start, not is_balanced(lines), (
        lines_start + tail_match.end() - 1 if tail_match else None
    ), not is_balanced(quoted_lines)


def fetch(store: Store, file: str, start: int, end: int) -> Iterator[tuple]:
    """Yield the content of a byte range, or null if the file is missing, unreadable or truncated."""
    try:
        with store.open(file) as stream:
            content = stream.read_at(end - start, start)
    except OSError:
        content = None
    yield (content if content is not None and len(content) == end - start else None,)
