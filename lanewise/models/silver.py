"""Parse raw payloads into typed measurements with a quality status, without shuffling the payloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lanewise.functions.expressions import literal, named
from lanewise.functions.parsing import (
    TEXT,
    any_unparseable,
    parse_json_object,
    null_if_negative,
    trimmed,
)
from lanewise.models.fields import CORE_FIELDS, EXTRA_FIELDS, FIELD_MAP
from lanewise.operators.joins import fits_broadcast, row_range_salt, salted_join
from lanewise.operators.lineage import materialize

RECORD_ID = "md5(concat(batch_id, ':', source_row_number))"
# In a stream, a batch's row ranges are not known up front, so every batch gets this many salts.
STREAM_SALTS = 64

_BATCH_COLUMNS = ("object_key", "file_name", "checksum_sha256", "batch_time")
_TYPED_FIELDS = {
    field: field_type for field, field_type in CORE_FIELDS.items() if field_type != TEXT
}


class UnreadableText(ValueError):
    """Raised in a strict build when a timestamp, number or flag cannot be parsed."""


def loaded_batches(ledger: DataFrame, before: str | None = None) -> DataFrame:
    """Return fully loaded batches, optionally only those loaded before the given timestamp."""
    loaded_df = ledger.filter("status = 'loaded'")
    return (
        loaded_df
        if before is None
        else loaded_df.filter(f"updated_at < TIMESTAMP {literal(before)}")
    )


def with_batch_number(ledger: DataFrame) -> DataFrame:
    """Add ``batch_number``, a numeric surrogate key that maps one-to-one to ``batch_id``."""
    numbered_df = ledger.withColumn("batch_number", F.monotonically_increasing_id())
    return materialize(
        materialize(numbered_df).withColumn(
            "batch_number", F.expr("min(batch_number) OVER (PARTITION BY batch_id)")
        )
    )


def field_texts(
    records_df: DataFrame,
    ledger: DataFrame,
    field_map: Mapping[str, str] = FIELD_MAP,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the records of loaded batches, with lineage, ``<field>_text`` and ``is_unreadable``.

    ``field_map`` maps payload keys to fields. To support renamed headers, several keys may map
    to one field; the first non-empty value is used. ``keep`` lists extra fields or additional
    ledger columns to include. The payload is retained only for unparseable records.
    """
    fields = [*CORE_FIELDS, *(name for name in keep if name in EXTRA_FIELDS)]
    ledger_columns = dict.fromkeys(
        [*_BATCH_COLUMNS, *(name for name in keep if name in ledger.columns)]
    )
    batches_df = loaded_batches(ledger).selectExpr("batch_id", *ledger_columns)
    if fits_broadcast(batches_df):
        return _parse_payload(
            records_df.join(F.broadcast(batches_df), "batch_id"), field_map, fields
        )
    texts_df = _parse_payload(records_df, field_map, fields)
    if records_df.isStreaming:
        replicated_df = batches_df.selectExpr(
            "*", f"explode(sequence(0L, {STREAM_SALTS - 1}L)) AS _salt"
        )
        salted_df = texts_df.selectExpr(
            "*", f"pmod({row_range_salt()}, {STREAM_SALTS}) AS _salt"
        )
        return salted_df.join(replicated_df, ["batch_id", "_salt"]).drop("_salt")
    return salted_join(texts_df, batches_df, "batch_id", row_range_salt(), records_df)


def _parse_payload(
    records_df: DataFrame, field_map: Mapping[str, str], fields: Sequence[str]
) -> DataFrame:
    if (
        unknown_fields := set(field_map.values())
        - CORE_FIELDS.keys()
        - EXTRA_FIELDS.keys()
    ):
        raise ValueError(
            f"The field map names unknown fields: {sorted(unknown_fields)}"
        )
    aliases = {
        key: f"_value{i}" for i, key in enumerate(field_map) if field_map[key] in fields
    }
    schema = StructType([StructField(key, StringType()) for key in aliases])
    # A generator parses the payload once; with a projection, every pushed-down filter would reparse it.
    parse_expr = (
        f"inline(array({parse_json_object('payload', literal(schema.json()))}))"
    )

    def build_field_expr(field: str) -> str:
        field_aliases = [
            alias for key, alias in aliases.items() if field_map[key] == field
        ]
        *preferred, fallback = field_aliases or [literal(None)]
        return f"coalesce({', '.join([*map(trimmed, preferred), fallback])})"

    unparseable_expr = any_unparseable(
        {
            build_field_expr(field): field_type
            for field, field_type in _TYPED_FIELDS.items()
        }
    )
    text_exprs = (
        f"{trimmed(build_field_expr(field))} AS {field}_text" for field in fields
    )
    return (
        records_df.selectExpr("*", f"{parse_expr} AS ({', '.join(aliases.values())})")
        .selectExpr(
            *records_df.columns, *text_exprs, f"{unparseable_expr} AS is_unreadable"
        )
        .withColumn("payload", F.expr("IF(is_unreadable, payload, NULL)"))
    )


def staged_records(texts_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the parseable rows of ``field_texts``, and add cleaned values and exclusion flags."""

    def build_extra_column_expr(name: str) -> str:
        return (
            f"{EXTRA_FIELDS[name].read(f'{name}_text')} AS {name}"
            if name in EXTRA_FIELDS
            else name
        )

    def build_exclusion_expr(token: str) -> str:
        return f"coalesce(find_in_set('{token}', exclusion) > 0, false)"

    typed_df = texts_df.filter("NOT is_unreadable").selectExpr(
        f"{RECORD_ID} AS record_id",
        "batch_id",
        "source_row_number",
        *_BATCH_COLUMNS,
        "ingested_at",
        *(
            f"{field_type.convert(f'{field}_text')} AS {field}"
            for field, field_type in CORE_FIELDS.items()
        ),
        *map(build_extra_column_expr, keep),
    )
    return typed_df.selectExpr(
        "*",
        *(
            f"{null_if_negative(f'{name}_raw')} AS {name}"
            for name in ("flow", "speed", "weighted_speed")
        ),
        f"{build_exclusion_expr('i')} AS flow_excluded",
        f"{build_exclusion_expr('v')} AS speed_excluded",
        f"{build_exclusion_expr('cat')} AS category_excluded",
    )


def get_unparseable_records(texts_df: DataFrame) -> DataFrame:
    """Return the rows of ``field_texts`` that staging quarantines, with their payload and ``problems``."""
    error_exprs = ", ".join(
        f"IF({field_type.unreadable(f'{field}_text')},"
        f" struct('{field}' AS field, '{field_type.name}' AS kind, {field}_text AS bad_text), NULL)"
        for field, field_type in _TYPED_FIELDS.items()
    )
    return texts_df.filter("is_unreadable").selectExpr(
        "batch_id",
        "source_row_number",
        "object_key",
        "payload",
        f"array_compact(array({error_exprs})) AS problems",
    )


def explode_parse_errors(quarantined_df: DataFrame) -> DataFrame:
    """Return one row per error in ``get_unparseable_records``, with its file, row and invalid text."""
    return quarantined_df.selectExpr(
        "batch_id", "source_row_number", "object_key", "inline(problems)"
    )


def require_parseable(texts_df: DataFrame) -> None:
    """Raise ``UnreadableText`` if staging would quarantine any row of ``field_texts``."""
    if error := explode_parse_errors(get_unparseable_records(texts_df)).first():
        raise UnreadableText(
            f"{error.object_key}, row {error.source_row_number}: "
            f"{error.field} holds {error.bad_text!r}, which is not a {error.kind}."
        )


def with_quality_status(staged_df: DataFrame) -> DataFrame:
    """Add a quality status and per-measure usability flags to each staged record.

    The two are independent: a category exclusion leaves both measures usable, and an error
    flag of 2 invalidates its measure but not the status. Metrics rely on the usability flags.
    """
    status_expr = """
        CASE WHEN exclusion IS NOT NULL THEN 'excluded'
             WHEN 1 IN (flow_error, speed_error) THEN 'data_error'
             WHEN coalesce(flow, speed) IS NULL THEN 'no_measurement'
             WHEN flow IS NULL OR speed IS NULL THEN 'partial'
             ELSE 'usable' END
    """
    return staged_df.selectExpr(
        "*",
        "CAST(period_start AS date) AS measure_date",
        "CAST(hour(period_start) AS smallint) AS measure_hour",
        f"{status_expr} AS quality_status",
        *(
            f"{name} IS NOT NULL AND coalesce({name}_error, 0) = 0 AND NOT {name}_excluded"
            f" AS {name}_usable"
            for name in ("flow", "speed")
        ),
    )


def measurements(
    records_df: DataFrame,
    ledger: DataFrame,
    field_map: Mapping[str, str] = FIELD_MAP,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return typed, quality-flagged parseable records of loaded batches, including older versions.

    ``keep`` adds extra fields, ledger columns, or a field's text as ``<field>_text``.
    """
    return with_quality_status(
        staged_records(field_texts(records_df, ledger, field_map, keep), keep)
    )


def site_summary(measurements_df: DataFrame) -> DataFrame:
    """Return the measurement time range and record counts per site and index."""
    # Pre-aggregate by channel so that the two distinct counts do not expand every record.
    channels_df = measurements_df.groupBy(
        "site_id", "site_index", "lane", "vehicle_category"
    ).agg(
        *named(
            first_period="min(period_start)",
            last_period="max(period_end)",
            n_records="count(*)",
            n_usable="count_if(quality_status = 'usable')",
        )
    )
    return channels_df.groupBy("site_id", "site_index").agg(
        *named(
            first_period="min(first_period)",
            last_period="max(last_period)",
            n_records="sum(n_records)",
            n_usable="sum(n_usable)",
            n_lanes="count(DISTINCT lane)",
            n_categories="count(DISTINCT vehicle_category)",
        )
    )


def status_daily(measurements_df: DataFrame) -> DataFrame:
    """Count records per day and quality status."""
    return measurements_df.groupBy("measure_date", "quality_status").agg(
        *named(
            n_records="count(*)",
            n_flow_usable="count_if(flow_usable)",
            n_speed_usable="count_if(speed_usable)",
            n_no_category="count_if(vehicle_category IS NULL)",
            n_deviation="count(deviation)",
        )
    )
