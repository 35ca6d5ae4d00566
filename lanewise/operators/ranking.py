"""Top-N and latest-record selection per group.

Spark keeps only each task's top-ranked rows before the shuffle (a partial window group limit),
so a skewed group shuffles only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.functions.expressions import key_hash
from lanewise.operators.joins import KeyPrefilter


def top_n_per_group(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked in ``position``. ``order_by`` holds SQL sort keys."""
    window = f"PARTITION BY {', '.join(group)} ORDER BY {', '.join(order_by)}"
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window}) AS position")
    return ranked_df.filter(f"position <= {n}")


def latest(
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    highest: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, ordered by the ``version`` columns. Null keys compare equal.

    Columns in ``highest`` take their maximum across all rows of the key. That requires shuffling
    all those rows, so it is intended for merging inputs that are already unique on the key.
    """
    version_order = ", ".join(f"{column} DESC" for column in version)
    window = f"PARTITION BY _hash, {', '.join(key)} ORDER BY {version_order}"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    select_exprs = (
        f"max({c}) OVER ({unbounded_window}) AS {c}" if c in highest else f"`{c}`"
        for c in rows.columns
    )
    return (
        rows.selectExpr("*", f"{key_hash(key)} AS _hash")
        .selectExpr(
            *(select_exprs if highest else "*"),
            f"row_number() OVER ({window}) AS _rank",
        )
        .filter("_rank = 1")
        .drop("_hash", "_rank")
    )


def latest_of_stored(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Like ``latest``, for inputs that are cheap to rescan. Unique keys bypass the sorts and the shuffle."""
    duplicate_filter = build_duplicate_key_filter(rows, key)
    return latest(duplicate_filter.candidates(rows), key, version).unionByName(
        duplicate_filter.others(rows)
    )


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> KeyPrefilter:
    """Build a prefilter for duplicate keys, which need ranking. Only key hashes are shuffled."""
    hash_counts_df = (
        rows.selectExpr(f"{key_hash(key)} AS _hash").groupBy("_hash").count()
    )
    return KeyPrefilter(hash_counts_df.filter("count > 1").select("_hash"), key)
