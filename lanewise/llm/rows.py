"""Input loading and cleaning helpers for the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.joins import broadcast_if_small
from lanewise.operators.lineage import materialize_iteration

# Parquet and Spark both accept invalid UTF-8, but Python cannot decode it.
VALID_UTF8_TEXT = "make_valid_utf8(coalesce(CAST({} AS string), ''))"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Keep one row per id, for operators that need a unique key to compare rows.

    Rows with a null id cannot be referenced and are dropped. For duplicate ids, the row with the
    greatest ``content_column`` value is kept. Duplicate detection shuffles only the ids.
    """
    df = df.filter(F.col(id_column).isNotNull())
    duplicate_ids, metrics = materialize_iteration(
        df.groupBy(id_column).count().filter("count > 1").select(id_column),
        n="count(*)",
    )
    if not metrics["n"]:
        return df
    duplicate_ids = broadcast_if_small(duplicate_ids)
    sort_key = F.struct(content_column, F.xxhash64(F.to_json(F.struct("*"))))
    deduplicated_df = (
        df.join(duplicate_ids, id_column, "left_semi")
        .select(id_column, F.struct("*").alias("row"), sort_key.alias("rank"))
        .groupBy(id_column)
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    unique_df = df.join(duplicate_ids, id_column, "left_anti")
    return df.limit(0).unionByName(unique_df).unionByName(deduplicated_df)
