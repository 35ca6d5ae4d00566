"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Null, empty and duplicate rows are handled as
documented by each stage's operator, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.jaccard import drop_near_duplicates
from lanewise.llm.mixing import MixPlan
from lanewise.llm.packing import pack_documents
from lanewise.llm.personal_data import redact_personal_data
from lanewise.llm.queries import default_mix_config, load_training_labels
from lanewise.llm.rows import read_table
from lanewise.llm.toxicity import drop_toxic, fit_toxicity
from lanewise.operators.lineage import materialize
from lanewise.session import build_session

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 6 MB, unless a limit is already configured.

    Every task copies each batch several times off-heap, which is costly at Spark's 64 MB default.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "6m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Documents with no words are kept."""
    limit_arrow_batch_size(spark)
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and keep one document per near-duplicate cluster. Documents with no words are kept."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with placeholders and update ``n_chars``. No rows are dropped."""
    limit_arrow_batch_size(spark)
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by the default weights, one row per use. Documents with no words are excluded."""
    return MixPlan(docs, default_mix_config(cut_documents=False)).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids as chunks of 2,048-token sequences, with a checksum per chunk."""
    limit_arrow_batch_size(spark)
    return pack_documents(docs).selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
