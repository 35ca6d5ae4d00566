"""Check exports against the supplier's data contract: header validation, field profiling and schema drift."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lanewise.functions.expressions import literal, named
from lanewise.functions.parsing import NUMBER, TIME, parse_json_object, trimmed
from lanewise.models.fields import CORE_FIELDS, FIELD_MAP, REQUIRED_FIELDS
from lanewise.models.silver import loaded_batches
from lanewise.operators.sequence import previous_row, with_window_columns

_PAYLOAD_MAP = parse_json_object("payload", "'map<string, string>'")
_COMMON_DELIMITERS = (",", ";", "\t")
_BYTE_ORDER_MARK = 0xFEFF


def header_conformity(
    file_shapes: DataFrame, field_map: Mapping[str, str] = FIELD_MAP
) -> DataFrame:
    """Report missing, extra and duplicate columns and the likely delimiter per file with a readable header."""

    def build_header_array(fields: set[str]) -> str:
        keys = ", ".join(
            literal(key) for key, field in field_map.items() if field in fields
        )
        return f"array({keys})"

    def sorted_array_except(left: str, right: str) -> str:
        return f"sort_array(array_except({left}, {right}))"

    ranked_delimiters = ", ".join(
        f"struct(length(replace(first_line, {literal(delimiter)})) AS rest, {rank} AS rank,"
        f" {literal(delimiter)} AS mark)"
        for rank, delimiter in enumerate(_COMMON_DELIMITERS)
    )
    report_columns = named(
        has_bom=f"ascii(first_line) = {_BYTE_ORDER_MARK}",
        missing_required=sorted_array_except(
            build_header_array(set(REQUIRED_FIELDS)), "names"
        ),
        missing_optional=sorted_array_except(
            build_header_array(CORE_FIELDS.keys() - set(REQUIRED_FIELDS)), "names"
        ),
        extra=sorted_array_except("names", build_header_array(set(CORE_FIELDS))),
        repeated="array_distinct(filter(names, (name, i) -> name = get(names, i + 1)))",
        likely_delimiter=f"least({ranked_delimiters}).mark",
    )
    return (
        file_shapes.filter("n_columns IS NOT NULL")
        .selectExpr("object_key", "first_line", "sort_array(header) AS names")
        .select("object_key", *report_columns)
        .selectExpr("*", "size(missing_required) + size(repeated) = 0 AS conforms")
    )


def field_profile(records: DataFrame) -> DataFrame:
    """Profile each payload key: present, empty, distinct, numeric and time counts, range and max length."""
    # Most values repeat, so pre-aggregate to parse each distinct value only once.
    value_counts = (
        records.selectExpr(f"explode({_PAYLOAD_MAP}) AS (payload_key, value)")
        .selectExpr("payload_key", f"{trimmed('value')} AS text")
        .groupBy("payload_key", "text")
        .agg(*named(n="count(*)"))
        .selectExpr("*", f"{NUMBER.read('text')} AS number")
    )
    return value_counts.groupBy("payload_key").agg(
        *named(
            n_present="sum(n)",
            n_empty="sum(IF(text IS NULL, n, 0))",
            n_distinct="count(text)",
            n_number="sum(IF(number IS NULL, 0, n))",
            n_time=f"sum(IF({TIME.accepts('text')}, n, 0))",
            min_number="min(number)",
            max_number="max(number)",
            max_length="max(length(text))",
        )
    )


def schema_drift(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report the columns added or removed in each loaded export since the previous one with the same name."""
    # A batch has only one or two distinct headers, so deduplicating first keeps the shuffle small.
    batch_columns = (
        records.selectExpr("batch_id", f"map_keys({_PAYLOAD_MAP}) AS header")
        .distinct()
        .selectExpr("batch_id", "explode_outer(header) AS name")
        .groupBy("batch_id")
        .agg(*named(columns="sort_array(collect_set(name))"))
    )
    exports = loaded_batches(ledger).select("batch_id", "export_name", "batch_time")
    return with_window_columns(
        exports.join(batch_columns, "batch_id"),
        ["export_name"],
        ["batch_time", "batch_id"],
        before=previous_row("batch_id", "columns"),
    ).selectExpr(
        "batch_id",
        "export_name",
        "size(columns) AS n_columns",
        "before.batch_id AS previous_batch_id",
        "array_except(columns, before.columns) AS added",
        "array_except(before.columns, columns) AS removed",
    )
