"""Predefined corpus jobs over a folder of ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.llm.embedding_dedup import find_near_duplicate_vectors
from lanewise.llm.extraction import extract_main_text
from lanewise.llm.jaccard import jaccard_components
from lanewise.llm.mixing import MixPlan, MixConfig, cyclic_weights
from lanewise.llm.packing import pack_documents
from lanewise.llm.personal_data import PII_TYPES, find_personal_data
from lanewise.llm.rows import read_table
from lanewise.llm.search import top_k
from lanewise.llm.substrings import remove_repeated_passages
from lanewise.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity

IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def default_mix_config(cut_documents: bool) -> MixConfig:
    """Return the default mix: cyclic weights 3, 1, 2, a budget of 1.5 times the corpus and at most two epochs."""
    return MixConfig(
        cyclic_weights((3, 1, 2)), budget=1.5, max_epochs=2, cut_documents=cut_documents
    )


def load_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the labels, excluding the 20% holdout set."""
    return read_table(spark, folder, "labels").filter(f"NOT {IS_HOLDOUT}")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and source target under the default mix."""
    return MixPlan(
        read_table(spark, folder, "documents"), default_mix_config(cut_documents=True)
    ).summary()


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and near-duplicate count at 80% Jaccard similarity on five-word shingles."""
    return jaccard_components(read_table(spark, folder, "documents"), count_links=True)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 35-word passages and return each document's removed word count and a hash of the remaining text."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each HTML page."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors at a cosine similarity threshold of 0.95 and flag the one to keep per group."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def exact_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest neighbours among all vectors for each vector whose id is a multiple of 50."""
    embeddings = read_table(spark, folder, "embeddings")
    return top_k(embeddings.filter("vec_id % 50 = 0"), embeddings)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a hash of each document's unobfuscated PII spans, plus a list of all its spans."""
    format_spans = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    return find_personal_data(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}' AND NOT s.disguised))) AS n_{kind}"
            for kind in PII_TYPES
        ),
        f"sha2({format_spans('filter(spans, s -> NOT s.disguised)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    documents = read_table(spark, folder, "documents")
    model = fit_toxicity(documents, load_training_labels(spark, folder))
    return score_toxicity(documents, model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )
