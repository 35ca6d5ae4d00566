"""Null-safe joins, salted joins for skewed keys, and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import key_hash, named, is_in
from lanewise.operators.lineage import checkpoint, materialize
from lanewise.session import task_count

BROADCAST_SETTING = "spark.lanewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_LISTED_KEYS = 1_000
# Rows per salt bucket when a table is joined to batches that are too many to broadcast.
ROWS_PER_SALT = 250_000
SIEVE_WORDS = 2**20

# Spark estimates from compressed files; rows in memory are many times larger.
_SIZE_EXPANSION_FACTOR = 16


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. Key columns appear once in the result."""
    aliases = {column: f"_right_{column}" for column in key}
    join_condition = " AND ".join(
        f"`{column}` <=> `{alias}`" for column, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(join_condition), how
    ).drop(*aliases.values())


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within ``spark.lanewise.broadcastBytes``.

    Spark's estimate is sufficient for small files. It ignores filters, so a DataFrame
    that appears too large is scanned to measure its size.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if estimated_bytes(df) * _SIZE_EXPANSION_FACTOR <= max_bytes:
        return True
    measured_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
    return (measured_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the limit; otherwise a join shuffles it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table with unique join keys, and add a hint to avoid a sort-merge join."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("shuffle_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_expr: str,
    keys_df: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the key with ``salt_expr`` to reduce skew.

    A lookup row is replicated only for the salts that occur with its key, so small keys add
    no overhead. ``keys_df`` is an optional, cheaper source of the same keys and salts as ``df``.
    """
    aliased_salt_expr = f"{salt_expr} AS _salt"
    key_salts_df = (
        (df if keys_df is None else keys_df)
        .selectExpr(key, aliased_salt_expr)
        .distinct()
    )
    replicated_df = key_salts_df.join(lookup_df, key)
    return (
        df.selectExpr("*", aliased_salt_expr)
        .join(replicated_df, [key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key: broadcast ``lookup_df`` if it fits, otherwise salt by ``spread_by``."""
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    salt_expr = f"pmod(xxhash64({spread_by}), {task_count(df.sparkSession)})"
    return salted_join(df, lookup_df, key, salt_expr, how=how)


def row_range_salt() -> str:
    """Return a salt expression that splits large batches by row range and keeps small ones in one bucket."""
    return f"coalesce(source_row_number, 0) DIV {ROWS_PER_SALT}"


def join_batches(df: DataFrame, batches_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``batch_id``: broadcast if possible, otherwise salt by ``source_row_number`` if present."""
    if fits_broadcast(batches_df):
        return df.join(F.broadcast(batches_df), "batch_id", how)
    if "source_row_number" not in df.columns:
        return df.join(batches_df, "batch_id", how)
    return salted_join(df, batches_df, "batch_id", row_range_salt(), how=how)


class KeyPrefilter:
    """A single-hash Bloom filter that splits rows by possible key membership, without shuffling them.

    ``hashes_df`` has one column, the ``key_hash`` of every key in the set. Each sets one bit in at most
    ``SIEVE_WORDS`` words, so a set of any size can be broadcast. There are no false negatives, but
    the false positive rate grows with the set, so an exact check must follow.
    """

    def __init__(self, hashes_df: DataFrame, key: Sequence[str]):
        word_index = f"pmod(shiftright({{}}, 6), {SIEVE_WORDS})".format
        bit_mask = "shiftleft(1L, int({} & 63))".format
        bitmap_df = (
            hashes_df.toDF("_hash")
            .groupBy(*named(_word=word_index("_hash")))
            .agg(*named(_bits=f"bit_or({bit_mask('_hash')})"))
        )
        self._words = F.broadcast(checkpoint(bitmap_df))
        self._is_set = F.expr(
            f"{word_index(key_hash(key))} = _word AND ({bit_mask(key_hash(key))} & _bits) <> 0"
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set or is a false positive."""
        return df.join(self._words, self._is_set, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not among the ``candidates``."""
        return df.join(self._words, self._is_set, "left_anti")


class BatchSet:
    """A set of batch IDs for filtering large tables.

    A small set becomes a predicate pushed down to the Parquet scan, which skips whole row groups.
    A larger set uses a semi-join.
    """

    def __init__(self, batches_df: DataFrame):
        self.rows = batches_df.select("batch_id")
        self._listed = [
            row[0] for row in self.rows.limit(MAX_LISTED_KEYS + 1).collect()
        ]

    def __bool__(self) -> bool:
        return bool(self._listed)

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose batch is in the set."""
        if len(self._listed) <= MAX_LISTED_KEYS:
            return df.filter(is_in("batch_id", self._listed))
        return join_batches(df, self.rows, "left_semi").select(*df.columns)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose batch is not in the set."""
        if len(self._listed) <= MAX_LISTED_KEYS:
            return df.filter(f"NOT {is_in('batch_id', self._listed)}")
        return join_batches(df, self.rows, "left_anti").select(*df.columns)
