"""Score texts for toxicity with a recurrent network trained on a size-limited labelled sample."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.expressions import named
from lanewise.llm.arrays import slice_text_batches
from lanewise.llm.jaccard import compute_shingle_sets
from lanewise.llm.rows import VALID_UTF8_TEXT
from lanewise.llm.window_model import Hyperparameters, WindowModel, fit_window_model
from lanewise.operators.lineage import materialize_iteration

THRESHOLD = 0.5

_SCORING_BATCH_BYTES = 3 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 5_000_000,
    design: Hyperparameters = Hyperparameters(),
) -> WindowModel:
    """Train a classifier on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Distinct texts are sampled by hash, without truncation, up to ``sample_rows`` rows and ``sample_bytes``
    total bytes per class. Null ids and labels are ignored, and a text with conflicting labels is
    treated as toxic. If either class has no examples, the model predicts a constant score.
    """
    texts = documents.selectExpr(
        "doc_id", f"{VALID_UTF8_TEXT.format('text')} AS text"
    ).selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS n_bytes")
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    labelled, metrics = materialize_iteration(
        texts.drop("text")
        .join(valid_labels, "doc_id")
        .groupBy("draw", "n_bytes")
        .agg(*named(toxic="max(toxic)")),
        share="avg(toxic)",
    )
    label_by_hash = {
        text_hash: label
        for label in (0, 1)
        for text_hash in _select_training_sample(
            labelled.filter(f"toxic = {label}"), sample_rows, sample_bytes
        )
    }
    # Small enough to broadcast: at most 2 * sample_rows hashes.
    sampled_hashes = documents.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash, pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(sampled_hashes), "draw")
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    sample = sample.take(_drop_near_duplicates(sample["text"].combine_chunks()))
    sample_labels = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()], np.int64
    )
    return fit_window_model(
        sample["text"].combine_chunks(), sample_labels, metrics["share"] or 0.0, design
    )


def score_toxicity(documents: DataFrame, model: WindowModel) -> DataFrame:
    """Add a toxicity ``score`` column between 0 and 1, computed from ``text`` alone.

    Null and blank texts get the minimum score, and long texts are not truncated. Each input row
    produces one output row, including duplicates. Other columns pass through, but an existing ``score``
    is overwritten. Empty input produces empty output.
    """
    return documents.withColumn("score", _build_score_column(model))


def drop_toxic(
    documents: DataFrame, model: WindowModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(_build_score_column(model) < threshold)


def _build_score_column(model: WindowModel) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": texts})], _SCORING_BATCH_BYTES
        )
        return pa.chunked_array(
            [model.scores(batch["text"]) for batch in batches], pa.float64()
        ).combine_chunks()

    return F.arrow_udf(score, "double")(F.expr(VALID_UTF8_TEXT.format("text")))


def _select_training_sample(
    labelled: DataFrame, max_rows: int, max_bytes: int
) -> list[int]:
    sampled_hashes = []
    for row in labelled.orderBy("draw").limit(max_rows).collect():
        if row.n_bytes <= max_bytes:
            sampled_hashes.append(row.draw)
            max_bytes -= row.n_bytes
    return sampled_hashes


def _drop_near_duplicates(texts: pa.Array) -> np.ndarray:
    """Return one row index per bottom-2 MinHash signature, so near-duplicates don't make neutral words predictive."""
    shingle_sets = (
        compute_shingle_sets(batch["text"], 5)
        for batch in slice_text_batches([pa.record_batch({"text": texts})])
    )
    row_by_signature = {
        shingles[:2].tobytes(): row
        for row, shingles in enumerate(chain.from_iterable(shingle_sets))
    }
    return np.array(sorted(row_by_signature.values()), np.int64)
