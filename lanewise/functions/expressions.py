"""Helpers for using SQL expression strings with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``: ``named(n="count(*)")`` gives ``count(*) AS n``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or a string-typed NULL for None."""
    if value is None:
        return "CAST(NULL AS string)"
    escaped = (
        str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string values, or ``false`` if there are none."""
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


def key_hash(columns: Iterable[str]) -> str:
    """Compute a 64-bit hash of a composite key that is sensitive to the position of nulls.

    IDs share long prefixes, so a window sorts much faster with this hash as its first key column.
    """
    return f"xxhash64({', '.join(f'{column}, isnull({column})' for column in columns)})"
