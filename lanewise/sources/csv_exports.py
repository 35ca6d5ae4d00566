"""Parse CSV exports with per-file headers and delimiters into numbered records of raw text.

Large files are read in parallel, even if they contain quoted line breaks:

1. Each block is scanned for both possible starting states: outside or inside quotes.
2. A window over the blocks resolves the quote state and splits the file into spans at record
   boundaries. A record longer than a block extends into continuation spans.
3. Records are counted per span; running totals give row numbers and the file's validation result.
4. Spans of valid files are parsed. Only records that cross span boundaries are shuffled.

Python is only used to fetch bytes and find split points. Steps 3 and 4 are Spark expressions.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions import csv_text
from lanewise.functions.expressions import literal, named
from lanewise.operators.lineage import checkpoint
from lanewise.session import task_count
from lanewise.sources import file_tasks
from lanewise.sources.file_tasks import run_tasks

BLOCK_SETTING = "spark.lanewise.csvBlockBytes"
DEFAULT_BLOCK_BYTES = 4 * 1024 * 1024
FILE_MISSING_MESSAGE = "A file vanished between counting and reading its records: "

_BYTE_RANGE_COLUMNS = ["file", "start", "end"]
_FILE_WINDOW = "PARTITION BY object_key"
_ORDERED_WINDOW = f"{_FILE_WINDOW} ORDER BY start"
_PRECEDING_WINDOW = (
    f"{_ORDERED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_SPANS_PER_BATCH = 8
# The header is copied to every span of its file, so it must end within this many bytes.
_HEADER_BYTES = 1024 * 1024

# Span text with the BOM stripped. Continuation spans get a leading quote to reopen the quoted value.
_SPAN_TEXT_EXPR = f"""
    CASE WHEN continues THEN concat('"', string(content))
         WHEN start = 0 AND startswith(content, X'{codecs.BOM_UTF8.hex()}') THEN string(substr(content, 4))
         ELSE string(content) END AS text
"""


def scan_spans(files_df: DataFrame) -> DataFrame:
    """Split landed files into spans, each with its file's metadata, header, counts and ``verdict``.

    ``verdict`` is the validation result. Besides CSV format errors, it can be ``unreadable`` for
    a file deleted since listing, or ``record_too_long`` for a record too large for a Spark row.
    """
    configured_bytes = int(
        files_df.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES))
    )
    # The header must start in the first block, even after a BOM.
    block_bytes = max(configured_bytes, len(codecs.BOM_UTF8) + 1)
    is_valid_delimiter = (
        r"""length(field_delimiter) = 1 AND field_delimiter NOT IN ('"', '\n', '\r')"""
    )
    n_bytes, max_file_bytes = (
        size or 0
        for size in files_df.selectExpr("sum(n_bytes)", "max(n_bytes)").first()
    )
    n_tasks = task_count(files_df.sparkSession, n_bytes)
    files_df = files_df.selectExpr(
        "*",
        f"IF({is_valid_delimiter}, field_delimiter, ',') AS delimiter",
        csv_text.ESCAPED_DELIMITER,
    )
    needs_split = f"(delimiter = field_delimiter AND n_bytes > {block_bytes})"
    spans_df = files_df.filter(f"NOT {needs_split}").selectExpr(
        "*",
        "0L AS start",
        "false AS continues",
        "IF(delimiter = field_delimiter, n_bytes, 0) AS end",
    )
    if max_file_bytes > block_bytes:
        spans_df = spans_df.unionByName(
            _split_at_record_boundaries(
                files_df.filter(needs_split), block_bytes, n_tasks
            )
        )
    return checkpoint(
        _with_validation_result(_with_record_counts(spans_df.repartition(n_tasks)))
    )


def file_shapes(spans_df: DataFrame) -> DataFrame:
    """Return one row per file with its validation result, header and record counts."""
    return spans_df.filter("start = 0")


def read_records(
    spans_df: DataFrame, carry: Sequence[str] = ("object_key",)
) -> DataFrame:
    """Parse valid files into records with ``source_row_number``, distinct ``headers`` and ``cells``.

    Short records are padded with nulls, and a duplicate header takes its last value.
    """
    valid_df = spans_df.filter("verdict = 'ok'")
    n_bytes, has_continuations = valid_df.selectExpr(
        "sum(end - start)", "any(continues)"
    ).first()
    last_index_expr = (
        "name -> size(header) - int(array_position(reverse(header), name))"
    )
    header_columns = named(
        headers="array_distinct(header)",
        columns=f"transform(array_distinct(header), {last_index_expr})",
        width="size(header)",
    )
    metadata_columns = [*carry, "headers", "columns", "width"]
    repartitioned_df = valid_df.select(
        *carry,
        *header_columns,
        "landing",
        *_BYTE_RANGE_COLUMNS,
        "delimiter",
        "escaped",
        "first_row",
        "continues",
        "open_row",
    ).repartition(task_count(spans_df.sparkSession, n_bytes or 0))

    is_fragment = "(continues OR source_row_number <=> open_row)"
    record_columns = [*metadata_columns, "delimiter", "escaped", "source_row_number"]
    records_df = (
        _extract_record_texts(repartitioned_df)
        .filter(f"NOT {is_fragment}")
        .select(*record_columns, "record")
    )
    if has_continuations:
        fragments_df = _extract_record_texts(
            repartitioned_df.filter("continues OR open_row IS NOT NULL")
        ).filter(is_fragment)
        fragment_expr = (
            "struct(start, IF(continues, substr(record, 2), record) AS text)"
        )
        concat_aggs = named(
            record=f"array_join(sort_array(collect_list({fragment_expr})).text, '')"
        )
        records_df = records_df.union(
            fragments_df.groupBy("file", *record_columns).agg(*concat_aggs).drop("file")
        )

    matches_header = "size(values) = width AND size(headers) = width"
    return records_df.selectExpr(
        "*", f"{csv_text.values('record')} AS values"
    ).selectExpr(
        *carry,
        "source_row_number",
        "headers",
        f"IF({matches_header}, values, transform(columns, column -> get(values, column))) AS cells",
    )


def with_payload(records_df: DataFrame, as_json: bool = True) -> DataFrame:
    """Add a ``payload`` column mapping headers to values, optionally serialized as JSON."""
    payload = F.map_from_arrays("headers", "cells")
    return records_df.withColumn("payload", F.to_json(payload) if as_json else payload)


def _fetch_span_content(spans_df: DataFrame) -> DataFrame:
    return run_tasks(
        spans_df,
        file_tasks.fetch,
        _BYTE_RANGE_COLUMNS,
        "content binary",
        rows_per_batch=_SPANS_PER_BATCH,
    )


def _extract_record_texts(spans_df: DataFrame) -> DataFrame:
    content_expr = f"coalesce(content, raise_error(concat({literal(FILE_MISSING_MESSAGE)}, file))) AS content"
    return (
        _fetch_span_content(spans_df)
        .selectExpr(*spans_df.columns, content_expr)
        .selectExpr(*spans_df.columns, _SPAN_TEXT_EXPR)
        .selectExpr(
            *spans_df.columns,
            f"posexplode({csv_text.records('text')}) AS (offset, record)",
        )
        .selectExpr("*", "first_row + offset AS source_row_number")
        .filter("source_row_number > 1")
    )


def _split_at_record_boundaries(
    files_df: DataFrame, block_bytes: int, n_tasks: int
) -> DataFrame:
    blocks_df = files_df.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(n_bytes - 1, 0L), {block_bytes}L)) AS start",
    ).selectExpr("*", f"least(start + {block_bytes}, n_bytes) AS end")
    quote_state_ddl = (
        "cut_outside bigint, opens boolean, cut_inside bigint, stays_open boolean"
    )
    repartitioned_df = blocks_df.repartition(n_tasks)
    quote_states_df = run_tasks(
        repartitioned_df,
        file_tasks.trace_quotes,
        ["file", "delimiter", "start", "end"],
        quote_state_ddl,
    )
    # Each block preserves the quote state, toggles it, or resets it to a fixed value. A block's
    # starting state is the last reset value, inverted once for each toggling block since then.
    toggle_count_expr = f"count_if(opens AND NOT stays_open) OVER ({_PRECEDING_WINDOW})"
    last_reset_expr = f"last(IF(opens = stays_open, int(opens) + flips, NULL), true) OVER ({_PRECEDING_WINDOW})"
    split_offset_expr = (
        "IF(start = 0, 0, coalesce(IF(inside, cut_inside, NULL), cut_outside))"
    )
    return (
        quote_states_df.selectExpr("*", f"{toggle_count_expr} AS flips")
        .selectExpr("*", f"(flips + coalesce({last_reset_expr}, 0)) % 2 = 1 AS inside")
        .selectExpr(
            *files_df.columns,
            f"{split_offset_expr} AS start",
            "inside AND cut_inside IS NULL AS continues",
        )
        .filter("start < n_bytes")
        .selectExpr("*", f"lead(start, 1, n_bytes) OVER ({_ORDERED_WINDOW}) AS end")
        .filter("start < end")
    )


def _with_record_counts(spans_df: DataFrame) -> DataFrame:
    """Add each span's record count and first index per width (field count). Counts exclude its last record."""
    is_too_long = f"end - start > {file_tasks.MAX_RECORD_BYTES}"
    content_df = _fetch_span_content(
        spans_df.withColumns(
            {"true_end": F.col("end"), "end": F.expr(f"IF({is_too_long}, start, end)")}
        )
    )
    first_record_expr = csv_text.first_record("text")
    stats_df = content_df.selectExpr("*", _SPAN_TEXT_EXPR).select(
        *(
            F.col("true_end").alias(name) if name == "end" else name
            for name in spans_df.columns
        ),
        *named(
            is_read="content IS NOT NULL",
            is_utf8="is_valid_utf8(text)",
            first_line=r"IF(start = 0, regexp_extract(string(content), r'[^\r\n]*+', 0), NULL)",
            first_record=f"IF(start = 0 OR (continues AND start < {_HEADER_BYTES}), {first_record_expr}, NULL)",
            sizes=csv_text.widths("text"),
        ),
    )
    width_stats_expr = (
        "struct(width, size(sizes) - size(array_remove(sizes, width)) - int(width = element_at(sizes, -1)) AS n,"
        " array_position(sizes, width) - 1 AS first)"
    )
    return stats_df.selectExpr(
        "* EXCEPT (sizes)",
        "size(sizes) - int(continues) AS n_begun",
        "try_element_at(sizes, -1) - int(continues) AS last_width",
        f"transform(array_distinct(sizes), width -> {width_stats_expr}) AS widths",
    )


def _with_row_numbers(spans_df: DataFrame) -> DataFrame:
    """Add row numbers, the header, and the total field count of each span's last record."""
    # A span's last record and its continuations share end_row, so sum their field counts by it.
    record_window = f"{_FILE_WINDOW}, end_row"
    continues_header = "end_row = 1 AND opening <> ''"
    header_text_expr = f"CASE WHEN start = 0 THEN first_record WHEN {continues_header} THEN substr(first_record, 2) END"
    last_record_expr = (
        "struct(full_width AS width, int(n_begun > 0) AS n, n_begun - 1L AS first)"
    )
    unbounded_window = (
        f"{_ORDERED_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        spans_df.select(
            "*",
            *named(
                end_row=f"sum(n_begun) OVER ({_ORDERED_WINDOW})",
                opening=f"first(first_record) OVER ({_ORDERED_WINDOW})",
            ),
        )
        .select(
            "*",
            *named(
                first_row="end_row - n_begun + int(NOT continues)",
                open_row=f"IF(lead(continues) OVER ({_ORDERED_WINDOW}), end_row, NULL)",
                header_text=f"array_join(collect_list({header_text_expr}) OVER ({unbounded_window}), '')",
                full_width=f"int(sum(last_width) OVER ({record_window}))",
                record_bytes=f"greatest(end - start, sum(IF(continues, end - start, 0)) OVER ({record_window}))",
            ),
        )
        .withColumns(
            {
                "header": F.expr(
                    f"IF(header_text = '', array(), {csv_text.values('header_text')})"
                ),
                "widths": F.expr(f"array_append(widths, {last_record_expr})"),
            }
        )
    )


def _with_validation_result(spans_df: DataFrame) -> DataFrame:
    first_too_wide_expr = "array_min(transform(widths, w -> IF(w.width > size(header) AND w.n > 0, w.first, NULL)))"
    short_count_expr = "aggregate(widths, 0L, (total, w) -> total + IF(w.width < size(header), w.n, 0))"
    is_header_too_long = f"continues AND end_row = 1 AND start >= {_HEADER_BYTES}"
    stats_df = _with_row_numbers(spans_df).select(
        "*",
        *named(
            all_read=f"min(is_read) OVER ({_FILE_WINDOW})",
            all_utf8=f"min(is_utf8) OVER ({_FILE_WINDOW})",
            too_long=f"max(record_bytes > {file_tasks.MAX_RECORD_BYTES} OR {is_header_too_long}) OVER ({_FILE_WINDOW})",
            n_columns="size(header)",
            n_records=f"sum(n_begun) OVER ({_FILE_WINDOW}) - 1",
            n_short=f"sum({short_count_expr}) OVER ({_FILE_WINDOW})",
            first_bad_row=f"min(first_row + {first_too_wide_expr}) OVER ({_FILE_WINDOW})",
        ),
    )
    validation_expr = """
        CASE WHEN NOT all_read THEN 'unreadable'
             WHEN delimiter <> field_delimiter THEN 'bad_delimiter'
             WHEN NOT all_utf8 THEN 'bad_encoding'
             WHEN too_long THEN 'record_too_long'
             WHEN n_columns = 0 THEN 'no_header'
             WHEN n_records = 0 THEN 'no_rows'
             WHEN first_bad_row IS NOT NULL THEN 'too_many_values'
             ELSE 'ok' END
    """
    has_header = "verdict IN ('ok', 'no_rows', 'too_many_values')"
    count_columns = ("n_columns", "n_records", "n_short", "first_bad_row")
    return stats_df.selectExpr("*", f"{validation_expr} AS verdict").selectExpr(
        *spans_df.drop(
            "is_read", "is_utf8", "first_record", "n_begun", "last_width", "widths"
        ).columns,
        "header",
        "first_row",
        "open_row",
        "verdict",
        *(f"IF({has_header}, {name}, NULL) AS {name}" for name in count_columns),
    )
