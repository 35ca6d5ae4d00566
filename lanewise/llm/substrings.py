"""Substring deduplication: remove repeated passages using difference-cover anchors.

A difference cover is a set of residues modulo a period whose differences give every residue.
Wherever two copies of a passage start, some shift smaller than the period aligns both with the
cover. It is therefore enough to hash short windows (anchors) at cover positions. Each repeated
anchor is then expanded to the full windows that contain it. These are also matched by hash, so
no pairwise comparison is needed, however often a passage occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanewise.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices_and_positions,
    concat_ranges,
    slice_text_batches,
)
from lanewise.llm.repeats import (
    Fingerprints,
    estimate_bucket_count,
    find_repeated_positions,
)
from lanewise.llm.rows import deduplicate_by_id
from lanewise.llm.words import split_words, window_hashes
from lanewise.operators.joins import broadcast_if_small
from lanewise.operators.lineage import materialize

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_ROUTE_SEED = 1_000
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"


@dataclass(frozen=True)
class Anchoring:
    """The cover period and anchor length for windows of ``window`` words."""

    window: int

    @property
    def period(self) -> int:
        """The longest period whose anchors span at least a third of the window, which limits chance matches."""
        return max(
            period
            for period in DIFFERENCE_COVERS
            if 3 * (self.window - period + 1) >= self.window
        )

    @property
    def anchor_words(self) -> int:
        """The maximum anchor length that fits in a window at every shift smaller than the period."""
        return self.window - self.period + 1


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including those within one document, and matching uses the original
    input. Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges (end exclusive)
    and the remaining words joined by single spaces as ``text``.

    Null or blank texts produce an empty string, texts shorter than the window keep all their
    words, and long texts are not truncated. Rows with a null ``doc_id`` are dropped. The rest are
    deduplicated by ``doc_id`` first, so rows sharing an id do not match each other. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    anchoring = Anchoring(window)
    docs = deduplicate_by_id(
        documents.selectExpr("CAST(doc_id AS long)", "CAST(text AS string)"),
        "doc_id",
        "text",
    )
    n_buckets = estimate_bucket_count(docs)

    anchor_runs = find_repeated_positions(
        docs,
        partial(_anchor_fingerprints, anchoring),
        n_buckets,
        max_gap=anchoring.period,
    )
    candidates = docs.join(
        broadcast_if_small(materialize(anchor_runs.select("doc_id", "runs"))), "doc_id"
    )
    window_runs = find_repeated_positions(
        candidates,
        partial(_candidate_window_fingerprints, anchoring),
        n_buckets,
        max_gap=window,
    )
    removed_ranges = window_runs.selectExpr(
        "doc_id",
        f"transform(runs, r -> struct(r.first AS start, r.last + {window} AS end)) AS removed",
    )
    return docs.join(
        broadcast_if_small(materialize(removed_ranges)), "doc_id", "left"
    ).mapInArrow(_remove_word_ranges, _RESULT_SCHEMA)


def _anchor_fingerprints(anchoring: Anchoring, batch: pa.RecordBatch) -> Fingerprints:
    words = split_words(batch["text"])
    rows, positions = parent_indices_and_positions(
        np.maximum(words.counts - anchoring.anchor_words + 1, 0)
    )
    in_cover = np.isin(
        np.arange(anchoring.period), DIFFERENCE_COVERS[anchoring.period]
    )[positions % anchoring.period]
    rows = rows[in_cover]
    positions = positions[in_cover]
    keys = window_hashes(
        words.hashes(), words.offsets[rows] + positions, anchoring.anchor_words
    )
    return Fingerprints(rows, positions, keys, routes=keys)


def _candidate_window_fingerprints(
    anchoring: Anchoring, batch: pa.RecordBatch
) -> Fingerprints:
    """Fingerprint the full windows that contain a repeated anchor."""
    words = split_words(batch["text"])
    runs = batch["runs"].flatten()
    run_rows = pc.list_parent_indices(batch["runs"]).to_numpy()
    first = np.maximum(runs.field("first").to_numpy() - anchoring.period + 1, 0)
    last = np.minimum(
        runs.field("last").to_numpy(), words.counts[run_rows] - anchoring.window
    )
    lengths = np.maximum(last - first + 1, 0)
    rows = np.repeat(run_rows, lengths)
    positions = concat_ranges(first, lengths)
    hashes = words.hashes()
    starts = words.offsets[rows] + positions
    keys, routing_hashes = (
        window_hashes(hashes, starts, anchoring.window, seed)
        for seed in (0, _ROUTE_SEED)
    )
    return Fingerprints(rows, positions, keys, routing_hashes)


def _remove_word_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = split_words(batch["text"])
        ranges = batch["removed"].fill_null([])
        starts, ends = (
            ranges.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        keep_mask = np.ones(len(words.values), bool)
        keep_mask[
            concat_ranges(
                words.offsets[pc.list_parent_indices(ranges).to_numpy()] + starts,
                ends - starts,
            )
        ] = False
        remaining_offsets = lengths_to_offsets(keep_mask)[words.offsets]
        remaining_words = list_array(
            remaining_offsets, words.values.filter(keep_mask).cast(pa.string())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(remaining_offsets),
                "removed": ranges,
                "text": pc.binary_join(remaining_words, " "),
            }
        )
