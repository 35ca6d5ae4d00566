"""Upserts by key and schema evolution for stored rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.operators.joins import join_null_safe


@dataclass(frozen=True)
class SchemaDiff:
    """Differences between an old and a new schema, ignoring column order and nullability."""

    added: tuple[str, ...]
    dropped: tuple[str, ...]
    retyped: tuple[str, ...]

    def __bool__(self) -> bool:
        return bool(self.added or self.dropped or self.retyped)


def diff_schemas(old_schema: StructType, new_schema: StructType) -> SchemaDiff:
    """Return the columns that were added, were dropped or changed type."""
    old_types = {field.name: field.dataType.simpleString() for field in old_schema}
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    return SchemaDiff(
        added=tuple(name for name in new_types if name not in old_types),
        dropped=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ),
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with null and casting changed types."""
    diff = diff_schemas(df.schema, schema)
    null_cols = {name: F.lit(None).cast(schema[name].dataType) for name in diff.added}
    cast_cols = {name: F.col(name).cast(schema[name].dataType) for name in diff.retyped}
    return df.withColumns({**null_cols, **cast_cols}).select(*schema.names)


def upsert(
    target: DataFrame,
    delta: DataFrame,
    key_cols: Sequence[str],
    change: str | None = None,
) -> DataFrame:
    """Return all delta rows plus the target rows with no matching key, using null-safe equality.

    The result has the delta's columns. ``change`` names an optional extra column that marks
    each delta row as ``replaced`` or ``inserted``.
    """
    unchanged_df = join_null_safe(
        target, delta.select(*key_cols), key_cols, "left_anti"
    )
    if change:
        existing_keys = (
            target.select(*key_cols).distinct().withColumn(change, F.lit("replaced"))
        )
        delta = join_null_safe(delta, existing_keys, key_cols, "left").fillna(
            {change: "inserted"}
        )
    return conform_to_schema(unchanged_df, delta.schema).unionByName(delta)
